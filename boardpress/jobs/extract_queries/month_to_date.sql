-- Orders per day of the current month.
SELECT to_date(ordered_at) AS order_date, count(DISTINCT order_id) AS n_orders
FROM {orders}
WHERE ordered_at >= cast(d0 AS timestamp_ntz) AND ordered_at < cutoff
GROUP BY 1
ORDER BY 1
