WITH orders AS (
    SELECT DISTINCT order_id, user_id, amount,
           date_trunc('month', ordered_at)::DATE AS period,
           coalesce(segment, 'UNKNOWN') AS segment
    FROM service_orders
),
spans AS (
    SELECT m.period, m.segment,
           count(DISTINCT user_id) FILTER (o.period = m.period) AS customers,
           count(*) FILTER (o.period = m.period) AS orders,
           coalesce(sum(amount) FILTER (o.period = m.period), 0) AS revenue,
           count(DISTINCT user_id) AS ytd_customers,
           count(*) AS ytd_orders,
           coalesce(sum(amount), 0) AS ytd_revenue
    FROM (SELECT DISTINCT period, segment FROM orders) m
    JOIN orders o ON o.segment = m.segment AND year(o.period) = year(m.period) AND o.period <= m.period
    GROUP BY 1, 2
),
metrics AS (
    SELECT period, segment, 'revenue' AS metric, revenue AS value, ytd_revenue AS ytd_value FROM spans
    UNION ALL
    SELECT period, segment, 'customers', customers, ytd_customers FROM spans
    UNION ALL
    SELECT period, segment, 'orders', orders, ytd_orders FROM spans
)
SELECT c.period, c.segment, c.metric,
       c.value::DECIMAL(28, 2) AS value,
       c.value::DOUBLE / nullif(m.value, 0)::DOUBLE AS mom_ratio,
       c.value::DOUBLE / nullif(y.value, 0)::DOUBLE AS yoy_ratio,
       c.ytd_value::DECIMAL(28, 2) AS ytd_value
FROM metrics c
LEFT JOIN metrics m
       ON m.segment = c.segment AND m.metric = c.metric AND m.period = c.period - INTERVAL 1 MONTH
LEFT JOIN metrics y
       ON y.segment = c.segment AND y.metric = c.metric AND y.period = c.period - INTERVAL 12 MONTH
