WITH orders AS (SELECT DISTINCT * FROM service_orders),
located AS (
    SELECT date_trunc('month', ordered_at)::DATE AS period, user_id, amount,
           coalesce(m.market_id::VARCHAR, 'UNKNOWN') AS market,
           coalesce(m.region, 'UNKNOWN') AS region
    FROM orders o
    LEFT JOIN markets m ON m.market_id = o.market_id
),
levels AS (
    SELECT *, 'market' AS level, market AS area FROM located
    UNION ALL
    SELECT *, 'region', region FROM located
    UNION ALL
    SELECT *, 'all', 'ALL' FROM located
),
areas AS (
    SELECT period, level, area,
           count(DISTINCT user_id) AS n_customers,
           count(*) AS n_orders,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM levels
    GROUP BY 1, 2, 3
)
SELECT a.*, a.revenue::DOUBLE / nullif(whole.revenue, 0)::DOUBLE AS revenue_share
FROM areas a
JOIN areas whole ON whole.period = a.period AND whole.level = 'all'
