-- Quotes are left out of the records, since no rule can match one or be stopped by one beside a comma.
WITH records AS (
    SELECT DISTINCT order_id,
           regexp_split_to_array(
               concat(order_id, ',', ordered_at::DATE, ',', segment, ',', amount, ',', note), '\r?\n'
           ) AS lines
    FROM service_orders
), lines AS (
    SELECT row_number() OVER (ORDER BY order_id, place) AS line_no, line
    FROM (SELECT order_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM records)
)
SELECT line_no, 'phone' AS rule
FROM lines
WHERE regexp_matches(line, '01[016789][- ]?\p{Nd}{3,4}[- ]?\p{Nd}{4}')
UNION ALL
SELECT line_no, 'email'
FROM lines
WHERE regexp_matches(line, '[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[\p{L}\p{N}_.]+')
