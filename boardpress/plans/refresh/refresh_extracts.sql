WITH orders AS (
    SELECT DISTINCT *, date_trunc('month', ordered_at)::DATE AS period FROM service_orders
),
active AS (SELECT DISTINCT market_id, user_id, period FROM orders WHERE user_id IS NOT NULL),
extracts AS (
    SELECT market_id, 'scorecard' AS extract_kind,
           count(DISTINCT (period, coalesce(segment, 'UNKNOWN'))) + count(DISTINCT period) AS n_rows,
           2 * count(*) AS total
    FROM orders
    GROUP BY 1
    UNION ALL
    SELECT a.market_id, 'growth', date_diff('month', min(a.period), max(a.period)) + 1, count(p.user_id)
    FROM active a
    LEFT JOIN active p
           ON p.market_id = a.market_id AND p.user_id = a.user_id AND p.period = a.period - INTERVAL 1 MONTH
    GROUP BY 1
    UNION ALL
    SELECT s.market_id, 'first_order',
           count(DISTINCT date_trunc('month', signup_at)), count(DISTINCT o.user_id)
    FROM signups s
    LEFT JOIN orders o
           ON o.user_id = s.user_id
          AND ordered_at::DATE - signup_at::DATE BETWEEN 0 AND 90
          AND ordered_at::DATE <= DATE '2026-08-31'
    WHERE signup_at::DATE <= DATE '2026-08-31'
    GROUP BY 1
)
SELECT market_id, extract_kind,
       coalesce(n_rows, 0) AS n_rows,
       if(n_rows >= 10, 'written', 'refused') AS status,
       CASE WHEN n_rows >= 10 THEN total END AS control_total
FROM (SELECT market_id, unnest(['scorecard', 'growth', 'first_order']) AS extract_kind FROM markets)
LEFT JOIN extracts USING (market_id, extract_kind)
