WITH orders AS (SELECT DISTINCT * FROM service_orders)
SELECT date_trunc('month', ordered_at)::DATE AS period,
       coalesce(segment, 'UNKNOWN') AS segment,
       false AS is_total,
       count(DISTINCT user_id) AS n_customers,
       count(*) AS n_orders,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM orders
GROUP BY 1, 2
UNION ALL
SELECT date_trunc('month', ordered_at)::DATE, 'ALL', true,
       count(DISTINCT user_id), count(*), coalesce(sum(amount), 0)::DECIMAL(28, 2)
FROM orders
GROUP BY 1
