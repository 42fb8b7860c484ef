WITH orders AS (SELECT DISTINCT * FROM service_orders),
spending AS (
    SELECT user_id, date_trunc('month', ordered_at)::DATE AS period, coalesce(sum(amount), 0) AS spend
    FROM orders
    WHERE user_id IS NOT NULL
    GROUP BY 1, 2
),
calendar AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period FROM spending
),
customers AS (SELECT user_id, min(period) AS cohort FROM spending GROUP BY 1),
customer_months AS (
    SELECT c.period, c.period = f.cohort AS is_first, a.spend, p.spend AS earlier
    FROM calendar c
    JOIN customers f ON f.cohort <= c.period
    LEFT JOIN spending a ON a.user_id = f.user_id AND a.period = c.period
    LEFT JOIN spending p ON p.user_id = f.user_id AND p.period = c.period - INTERVAL 1 MONTH
)
SELECT period,
       coalesce(sum(spend), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(spend) FILTER (is_first), 0)::DECIMAL(28, 2) AS new_revenue,
       coalesce(sum(spend) FILTER (earlier IS NULL AND NOT is_first), 0)::DECIMAL(28, 2)
           AS returning_revenue,
       coalesce(sum(spend - earlier) FILTER (spend > earlier), 0)::DECIMAL(28, 2) AS expansion,
       coalesce(sum(earlier - spend) FILTER (spend < earlier), 0)::DECIMAL(28, 2) AS contraction,
       coalesce(sum(earlier) FILTER (spend IS NULL), 0)::DECIMAL(28, 2) AS churned_revenue
FROM customer_months
GROUP BY 1
