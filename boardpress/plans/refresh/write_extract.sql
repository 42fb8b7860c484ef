SELECT DISTINCT order_id, market_id, ordered_at::DATE AS order_date,
       nullif(segment, '') AS segment, amount, nullif(note, '') AS note
FROM service_orders
