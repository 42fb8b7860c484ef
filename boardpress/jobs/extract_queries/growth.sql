-- Each month's active customers by growth state, and those lost since the month before.
WITH active AS (
    SELECT DISTINCT user_id, trunc(to_date(ordered_at), 'month') AS period
    FROM {orders}
    WHERE user_id IS NOT NULL AND ordered_at < cutoff
),
months AS (
    SELECT period,
           count(*) AS n_active,
           count_if(last_active IS NULL) AS n_new,
           count_if(last_active = add_months(period, -1)) AS n_retained
    FROM (SELECT period, lag(period) OVER (PARTITION BY user_id ORDER BY period) AS last_active FROM active)
    GROUP BY period
),
-- The calendar bounds this map. Months without a customer are missing from it.
calendar AS (
    SELECT explode(sequence(min(period), max(period), INTERVAL 1 MONTH)) AS period,
           map_from_entries(collect_list(struct(period, struct(n_active, n_new, n_retained)))) AS figures
    FROM months
),
filled AS (
    SELECT period, try_element_at(figures, period) AS own, try_element_at(figures, add_months(period, -1)) AS earlier
    FROM calendar
)
SELECT period,
       zeroifnull(own.n_active) AS n_active,
       zeroifnull(own.n_new) AS n_new,
       zeroifnull(own.n_retained) AS n_retained,
       zeroifnull(own.n_active - own.n_new - own.n_retained) AS n_returning,
       zeroifnull(earlier.n_active) - zeroifnull(own.n_retained) AS n_churned
FROM filled
ORDER BY period
