WITH orders AS (SELECT DISTINCT * FROM service_orders),
labelled AS (
    SELECT *, coalesce(segment, 'UNKNOWN') AS label, false AS is_total FROM orders
    UNION ALL
    SELECT *, 'ALL', true FROM orders
),
scorecard AS (
    SELECT date_trunc('month', ordered_at)::DATE AS period, label AS segment, is_total,
           count(DISTINCT user_id) AS n_customers,
           count(*) AS n_orders,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM labelled
    GROUP BY 1, 2, 3
),
written AS (
    SELECT segment, is_total, concat_ws(chr(10), segment, n_customers, n_orders, revenue) AS cells
    FROM scorecard
),
passed AS (
    SELECT segment, is_total
    FROM written
    GROUP BY 1, 2
    HAVING count(*) >= 10
       AND NOT bool_or(regexp_matches(cells, '01[016789][- ]?\p{Nd}{3,4}[- ]?\p{Nd}{4}'))
       AND NOT bool_or(regexp_matches(cells, '[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[\p{L}\p{N}_.]+'))
)
SELECT * FROM scorecard SEMI JOIN passed USING (segment, is_total)
