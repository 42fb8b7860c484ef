WITH orders AS (SELECT DISTINCT * FROM service_orders)
SELECT date_trunc('month', ordered_at)::DATE AS period,
       coalesce(segment, 'UNKNOWN') AS segment,
       count(DISTINCT user_id) AS n_customers,
       count(*) AS n_orders,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       max(CASE WHEN received_at < DATE '2026-08-24' THEN 1
                WHEN received_at < DATE '2026-08-31' THEN 2
                ELSE 3 END) AS last_load
FROM orders
GROUP BY 1, 2
