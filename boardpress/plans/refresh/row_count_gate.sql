WITH expected AS (
    SELECT market_id,
           unnest(generate_series(DATE '2023-01-01', DATE '2026-08-01', INTERVAL 1 MONTH))::DATE AS period
    FROM markets
)
SELECT e.market_id, e.period,
       count(DISTINCT order_id) AS n_rows,
       n_rows >= 10 AS passes_extract,
       n_rows >= 1 AS passes_build
FROM expected e
LEFT JOIN service_orders o ON o.market_id = e.market_id AND date_trunc('month', ordered_at)::DATE = e.period
GROUP BY 1, 2
