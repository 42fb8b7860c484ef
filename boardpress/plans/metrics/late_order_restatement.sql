WITH orders AS (SELECT DISTINCT * FROM service_orders),
dated AS (
    SELECT *, date_trunc('week', last_day(ordered_at))::DATE + 7 AS published_on FROM orders
)
SELECT date_trunc('month', ordered_at)::DATE AS period,
       published_on,
       count(DISTINCT user_id) FILTER (received_at < published_on) AS first_customers,
       count(*) FILTER (received_at < published_on) AS first_orders,
       coalesce(sum(amount) FILTER (received_at < published_on), 0)::DECIMAL(28, 2) AS first_revenue,
       count(DISTINCT user_id) AS final_customers,
       count(*) AS final_orders,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS final_revenue
FROM dated
GROUP BY 1, 2
