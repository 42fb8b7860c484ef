WITH accounts AS (
    SELECT date_trunc('month', signup_at)::DATE AS cohort,
           coalesce(channel, 'UNKNOWN') AS channel,
           EXISTS (
               SELECT 1 FROM service_orders o
               WHERE o.user_id = s.user_id AND ordered_at::DATE - signup_at::DATE BETWEEN 0 AND 90
           ) AS converted
    FROM signups s
    WHERE signup_at < DATE '2026-06-01'
),
this_year AS (
    SELECT cohort, channel,
           count(*) AS signups,
           count(*) FILTER (converted) AS converts,
           count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share,
           avg(converted::INTEGER) AS rate
    FROM accounts
    GROUP BY 1, 2
),
last_year AS (SELECT * REPLACE ((cohort + INTERVAL 12 MONTH)::DATE AS cohort) FROM this_year)
SELECT cohort, channel,
       coalesce(c.signups, 0) AS n_signups,
       coalesce(c.converts, 0) AS n_first,
       coalesce(p.signups, 0) AS prior_signups,
       coalesce(p.converts, 0) AS prior_first,
       (coalesce(c.share, 0) - coalesce(p.share, 0)) * coalesce(p.rate, 0) AS mix_effect,
       coalesce(c.share, 0) * (coalesce(c.rate, 0) - coalesce(p.rate, 0)) AS rate_effect
FROM this_year c
FULL JOIN last_year p USING (cohort, channel)
WHERE cohort IN (SELECT cohort FROM this_year INTERSECT SELECT cohort FROM last_year)
