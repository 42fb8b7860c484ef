-- First- and second-order rates per signup month, against the same month a year earlier.
WITH order_days AS (
    SELECT user_id, to_date(ordered_at) AS order_date, min(order_id) != max(order_id) AS has_several
    FROM {orders}
    WHERE user_id IS NOT NULL AND ordered_at < cutoff
    GROUP BY 1, 2
),
histories AS (
    SELECT to_date(signup_at) AS signup_date,
           order_date,
           if(has_several, order_date, lead(order_date) OVER account) AS next_date,
           row_number() OVER account AS day_no
    FROM {signups} s
    LEFT JOIN order_days o ON o.user_id = s.user_id AND order_date >= to_date(signup_at)
    WHERE signup_at < cutoff
    WINDOW account AS (PARTITION BY s.user_id ORDER BY order_date)
),
cohorts AS (
    SELECT trunc(signup_date, 'month') AS cohort,
           count(*) AS n_signups,
           count_if(datediff(order_date, signup_date) <= horizon) AS n_first,
           count_if(datediff(order_date, signup_date) <= horizon AND datediff(next_date, order_date) <= horizon)
               AS n_second
    FROM histories
    WHERE day_no = 1
    GROUP BY 1
),
rates AS (
    SELECT *,
           if(datediff(as_of, last_day(cohort)) >= horizon, try_divide(n_first, n_signups), NULL) AS first_rate,
           if(datediff(as_of, last_day(cohort)) >= 2 * horizon, try_divide(n_second, n_first), NULL) AS second_rate
    FROM cohorts
)
SELECT *,
       first_rate - max(first_rate) OVER year_before AS first_rate_yoy_diff,
       second_rate - max(second_rate) OVER year_before AS second_rate_yoy_diff
FROM rates
WINDOW year_before AS (PARTITION BY month(cohort) ORDER BY year(cohort) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
ORDER BY cohort
