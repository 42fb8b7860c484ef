WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', ordered_at)::DATE AS period
    FROM service_orders
    WHERE user_id IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period FROM active
),
customer_months AS (
    SELECT c.period,
           c.period = f.first_month AS is_first,
           a.user_id IS NOT NULL AS is_active,
           p.user_id IS NOT NULL AS was_active
    FROM calendar c
    JOIN (SELECT user_id, min(period) AS first_month FROM active GROUP BY 1) f ON f.first_month <= c.period
    LEFT JOIN active a ON a.user_id = f.user_id AND a.period = c.period
    LEFT JOIN active p ON p.user_id = f.user_id AND p.period = c.period - INTERVAL 1 MONTH
)
SELECT period,
       count(*) FILTER (is_active) AS n_active,
       count(*) FILTER (is_first) AS n_new,
       count(*) FILTER (is_active AND was_active) AS n_retained,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS n_returning,
       count(*) FILTER (was_active AND NOT is_active) AS n_churned
FROM customer_months
GROUP BY 1
