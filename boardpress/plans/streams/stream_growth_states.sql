WITH months AS (
    SELECT user_id, date_trunc('month', ordered_at)::DATE AS period, count(DISTINCT order_id) AS n_orders
    FROM service_orders
    WHERE user_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*,
       CASE WHEN m.period = min(m.period) OVER (PARTITION BY m.user_id) THEN 'new'
            WHEN p.user_id IS NOT NULL THEN 'retained'
            ELSE 'returning' END AS state
FROM months m
LEFT JOIN months p ON p.user_id = m.user_id AND p.period = m.period - INTERVAL 1 MONTH
