WITH orders AS (SELECT DISTINCT * FROM service_orders),
histories AS (
    SELECT s.user_id, signup_at::DATE AS signup_date,
           list(order_id ORDER BY ordered_at, order_id) AS ids,
           list(ordered_at::DATE ORDER BY ordered_at, order_id) AS dates
    FROM signups s
    LEFT JOIN orders o ON o.user_id = s.user_id AND ordered_at::DATE >= signup_at::DATE
    WHERE signup_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT user_id, signup_date,
       ids[1] AS first_order_id,
       ids[2] AS second_order_id,
       (dates[1] - signup_date)::INTEGER AS days_to_first,
       (dates[2] - dates[1])::INTEGER AS days_to_second
FROM histories
