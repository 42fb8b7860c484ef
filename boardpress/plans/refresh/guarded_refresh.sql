WITH extracts AS (
    SELECT market_id, date_trunc('month', ordered_at)::DATE AS period,
           count(DISTINCT ordered_at::DATE) AS n_rows,
           count(DISTINCT order_id) AS n_orders,
           max(ordered_at::DATE) AS latest_date
    FROM service_orders
    GROUP BY 1, 2
),
decided AS (
    SELECT m.market_id,
           if(n_rows >= 10, 'replaced', 'kept') AS status,
           coalesce(n_rows, 0) AS n_candidate
    FROM markets m
    LEFT JOIN extracts e ON e.market_id = m.market_id AND e.period = DATE '2026-08-01'
)
SELECT d.*, coalesce(n_rows, 0) AS n_stored, coalesce(n_orders, 0) AS stored_orders, latest_date
FROM decided d
LEFT JOIN extracts e
       ON e.market_id = d.market_id
      AND e.period = if(status = 'replaced', DATE '2026-08-01', DATE '2026-07-01')
