WITH active AS (
    SELECT DISTINCT user_id, ordered_at::DATE AS active_on FROM service_orders WHERE user_id IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS order_date
    FROM active
)
SELECT order_date,
       count(DISTINCT user_id) FILTER (active_on = order_date) AS active_1d,
       count(DISTINCT user_id) FILTER (active_on > order_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d
FROM calendar
LEFT JOIN active ON active_on > order_date - 28 AND active_on <= order_date
GROUP BY 1
