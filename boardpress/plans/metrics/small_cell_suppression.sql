WITH orders AS (
    SELECT DISTINCT order_id, user_id, market_id, amount,
           date_trunc('month', ordered_at)::DATE AS period,
           coalesce(segment, 'UNKNOWN') AS segment
    FROM service_orders
    SEMI JOIN markets USING (market_id)
),
sized AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY period, market_id, segment) < 5 AS pooled
    FROM orders
),
cells AS (
    SELECT period, market_id, if(pooled, 'OTHER', segment) AS segment, pooled,
           count(DISTINCT user_id) AS n_customers,
           count(*) AS n_orders,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM sized
    GROUP BY 1, 2, 3, 4
)
SELECT period, market_id, segment, pooled,
       CASE WHEN n_customers >= 5 THEN n_customers END AS n_customers,
       CASE WHEN n_customers >= 5 THEN n_orders END AS n_orders,
       CASE WHEN n_customers >= 5 THEN revenue END AS revenue
FROM cells
