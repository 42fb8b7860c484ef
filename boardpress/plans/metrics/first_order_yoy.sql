WITH orders AS (SELECT DISTINCT * FROM service_orders),
accounts AS (
    SELECT user_id, signup_at::DATE AS signup_date
    FROM signups
    WHERE signup_at::DATE <= DATE '2026-08-31'
),
histories AS (
    SELECT a.user_id, signup_date, list(ordered_at::DATE ORDER BY ordered_at, order_id) AS dates
    FROM accounts a
    LEFT JOIN orders o
           ON o.user_id = a.user_id AND ordered_at::DATE BETWEEN signup_date AND DATE '2026-08-31'
    GROUP BY 1, 2
),
cohorts AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort,
           count(*) AS n_signups,
           count(*) FILTER (dates[1] - signup_date <= 90) AS n_first,
           count(*) FILTER (dates[1] - signup_date <= 90 AND dates[2] - dates[1] <= 90) AS n_second
    FROM histories
    GROUP BY 1
),
rates AS (
    SELECT *,
           CASE WHEN last_day(cohort) + 90 <= DATE '2026-08-31' THEN n_first / n_signups END AS first_rate,
           CASE WHEN last_day(cohort) + 180 <= DATE '2026-08-31' THEN n_second / nullif(n_first, 0) END
               AS second_rate
    FROM cohorts
)
SELECT r.*,
       r.first_rate - p.first_rate AS first_rate_yoy_diff,
       r.second_rate - p.second_rate AS second_rate_yoy_diff
FROM rates r
LEFT JOIN rates p ON p.cohort = r.cohort - INTERVAL 12 MONTH
