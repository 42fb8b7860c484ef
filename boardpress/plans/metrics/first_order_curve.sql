WITH accounts AS (
    SELECT user_id, signup_at::DATE AS signup_date
    FROM signups
    WHERE signup_at::DATE <= DATE '2026-08-31'
),
waits AS (
    SELECT a.user_id, signup_date, min(ordered_at::DATE) - signup_date AS wait
    FROM accounts a
    LEFT JOIN service_orders o ON o.user_id = a.user_id AND ordered_at::DATE >= signup_date
    GROUP BY 1, 2
),
points AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort,
           day_no,
           count(*) FILTER (signup_date + day_no <= DATE '2026-08-31') AS n_observed,
           count(*) FILTER (signup_date + day_no <= DATE '2026-08-31' AND wait <= day_no) AS n_converted
    FROM (SELECT *, unnest(generate_series(0, 90))::INTEGER AS day_no FROM waits)
    GROUP BY 1, 2
)
SELECT c.*,
       c.n_converted / nullif(c.n_observed, 0) AS rate,
       p.n_converted / nullif(p.n_observed, 0) AS prior_year_rate
FROM points c
LEFT JOIN points p ON p.day_no = c.day_no AND p.cohort = c.cohort - INTERVAL 12 MONTH
