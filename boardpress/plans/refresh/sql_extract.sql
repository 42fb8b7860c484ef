WITH orders AS (SELECT DISTINCT * FROM service_orders)
SELECT date_trunc('month', ordered_at)::DATE AS period,
       coalesce(segment, 'UNKNOWN') AS segment,
       count(*) AS n_orders,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM orders
WHERE ordered_at >= DATE '2025-09-01' AND ordered_at < DATE '2026-09-01'
GROUP BY 1, 2
