WITH orders AS (SELECT DISTINCT * FROM service_orders),
weeks AS (
    SELECT date_trunc('week', ordered_at)::DATE AS week_start,
           coalesce(segment, 'UNKNOWN') AS segment,
           count(DISTINCT user_id) AS n_customers,
           count(*) AS n_orders,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM orders
    GROUP BY 1, 2
)
SELECT w.*,
       w.n_customers - coalesce(p.n_customers, 0) AS customers_change,
       w.n_orders - coalesce(p.n_orders, 0) AS orders_change,
       (w.revenue - coalesce(p.revenue, 0))::DECIMAL(28, 2) AS revenue_change
FROM weeks w
LEFT JOIN weeks p ON p.segment = w.segment AND p.week_start = w.week_start - 7
