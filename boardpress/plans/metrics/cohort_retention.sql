WITH orders AS (SELECT DISTINCT * FROM service_orders),
spending AS (
    SELECT user_id, date_trunc('month', ordered_at)::DATE AS period, coalesce(sum(amount), 0) AS spend
    FROM orders
    WHERE user_id IS NOT NULL
    GROUP BY 1, 2
),
calendar AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period FROM spending
),
customers AS (SELECT user_id, min(period) AS cohort FROM spending GROUP BY 1)
SELECT f.cohort,
       date_diff('month', f.cohort, c.period)::INTEGER AS month_offset,
       count(*) AS n_cohort,
       count(s.user_id) AS n_active,
       count(s.user_id) / count(*) AS retention,
       (sum(sum(s.spend)) OVER (PARTITION BY f.cohort ORDER BY c.period))::DECIMAL(28, 2)
           AS cumulative_revenue
FROM calendar c
JOIN customers f ON f.cohort <= c.period
LEFT JOIN spending s ON s.user_id = f.user_id AND s.period = c.period
GROUP BY f.cohort, c.period
