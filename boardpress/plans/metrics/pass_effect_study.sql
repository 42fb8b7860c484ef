WITH orders AS (SELECT DISTINCT * FROM service_orders),
adoptions AS (
    SELECT user_id, min(starts_on) AS adopted_on
    FROM pass_periods
    WHERE ends_on IS NULL OR ends_on >= starts_on
    GROUP BY 1
),
candidates AS (
    SELECT DISTINCT user_id, (date_trunc('month', ordered_at) + INTERVAL 1 MONTH)::DATE AS period FROM orders
),
measured AS (
    SELECT period,
           date_diff('month', period, adopted_on) = 0 AS is_adopter,
           adopted_on IS NULL OR date_diff('month', period, adopted_on) > 3 AS is_control,
           count(*) FILTER (date_diff('month', period, ordered_at) BETWEEN -3 AND -1) AS n_before,
           count(*) FILTER (date_diff('month', period, ordered_at) BETWEEN 1 AND 3) AS n_after
    FROM candidates
    JOIN orders USING (user_id)
    LEFT JOIN adoptions USING (user_id)
    WHERE period BETWEEN DATE '2023-04-01' AND DATE '2026-05-01'
    GROUP BY user_id, period, adopted_on
)
SELECT period,
       count(*) FILTER (is_adopter) AS n_adopters,
       count(*) FILTER (is_control) AS n_controls,
       avg(n_before) FILTER (is_adopter) AS adopter_before,
       avg(n_after) FILTER (is_adopter) AS adopter_after,
       avg(n_before) FILTER (is_control) AS control_before,
       avg(n_after) FILTER (is_control) AS control_after,
       (adopter_after - adopter_before) - (control_after - control_before) AS effect
FROM measured
GROUP BY 1
HAVING n_adopters > 0 AND n_controls > 0
