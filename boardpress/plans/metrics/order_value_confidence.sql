WITH orders AS (
    SELECT DISTINCT order_id, user_id, amount, date_trunc('month', ordered_at)::DATE AS period
    FROM service_orders
    WHERE user_id IS NOT NULL AND amount IS NOT NULL
),
months AS (SELECT period, avg(amount) AS mean_amount, count(*) AS n_orders FROM orders GROUP BY 1),
residuals AS (
    SELECT period, mean_amount, n_orders, sum(amount - mean_amount) AS residual
    FROM orders
    JOIN months USING (period)
    GROUP BY period, mean_amount, n_orders, user_id
)
SELECT period, count(*) AS n_customers, mean_amount, sqrt(sum(residual * residual)) / n_orders AS std_error
FROM residuals
GROUP BY period, mean_amount, n_orders
