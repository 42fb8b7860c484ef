WITH orders AS (SELECT DISTINCT * FROM service_orders)
SELECT order_id, 'repeated' AS code FROM service_orders GROUP BY 1 HAVING count(*) > 1
UNION ALL
SELECT order_id, 'unknown_user' FROM orders ANTI JOIN signups USING (user_id) WHERE user_id IS NOT NULL
UNION ALL
SELECT order_id, 'before_signup' FROM orders JOIN signups USING (user_id)
WHERE ordered_at::DATE < signup_at::DATE
UNION ALL
SELECT order_id, 'unknown_market' FROM orders ANTI JOIN markets USING (market_id)
UNION ALL
SELECT order_id, 'no_segment' FROM orders WHERE segment IS NULL OR segment = ''
UNION ALL
SELECT order_id, 'no_amount' FROM orders WHERE amount IS NULL
UNION ALL
SELECT order_id, 'negative_amount' FROM orders WHERE amount < 0
UNION ALL
SELECT order_id, 'received_early' FROM orders WHERE received_at < ordered_at
