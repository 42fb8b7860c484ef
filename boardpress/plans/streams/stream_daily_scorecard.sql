WITH orders AS (SELECT DISTINCT * FROM service_orders)
SELECT ordered_at::DATE AS order_date,
       coalesce(segment, 'UNKNOWN') AS segment,
       count(DISTINCT user_id) AS n_customers,
       count(*) AS n_orders,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM orders
GROUP BY 1, 2
