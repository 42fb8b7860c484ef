WITH orders AS (SELECT DISTINCT * FROM service_orders),
histories AS (
    SELECT list(ordered_at::DATE ORDER BY ordered_at, order_id) AS dates
    FROM orders
    WHERE user_id IS NOT NULL AND ordered_at::DATE <= DATE '2026-08-31'
    GROUP BY user_id
),
customers AS (
    SELECT year(dates[1])::INTEGER AS first_year,
           (coalesce(dates[2], DATE '2026-08-31') - dates[1])::INTEGER AS duration,
           len(dates) > 1 AS has_second
    FROM histories
),
steps AS (
    SELECT e.first_year, e.day_no,
           count(*) AS n_at_risk,
           count(*) FILTER (c.has_second AND c.duration = e.day_no) AS n_second
    FROM (SELECT DISTINCT first_year, duration AS day_no FROM customers WHERE has_second) e
    JOIN customers c ON c.first_year = e.first_year AND c.duration >= e.day_no
    GROUP BY 1, 2
)
SELECT *, product(1 - n_second / n_at_risk) OVER (PARTITION BY first_year ORDER BY day_no) AS still_waiting
FROM steps
