WITH orders AS (SELECT DISTINCT * FROM service_orders),
marked AS (
    SELECT *,
           EXISTS (
               SELECT 1 FROM pass_periods p
               WHERE p.user_id = o.user_id
                 AND starts_on <= ordered_at::DATE
                 AND (ends_on IS NULL OR ends_on >= ordered_at::DATE)
           ) AS under_pass
    FROM orders o
)
SELECT date_trunc('month', ordered_at)::DATE AS period,
       under_pass,
       count(DISTINCT user_id) AS n_customers,
       count(*) AS n_orders,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM marked
GROUP BY 1, 2
