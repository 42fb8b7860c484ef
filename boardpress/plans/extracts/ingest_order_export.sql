WITH orders AS (
    SELECT DISTINCT order_id, ordered_at::DATE AS order_date, amount,
           nullif(replace(segment, chr(13) || chr(10), chr(10)), '') AS segment,
           nullif(replace(note, chr(13) || chr(10), chr(10)), '') AS note
    FROM service_orders
), records AS (
    SELECT *,
           len(string_split(concat(segment, note), chr(10))) AS n_lines,
           regexp_matches(
               concat(segment, chr(10), note),
               '01[016789][- ]?\p{Nd}{3,4}[- ]?\p{Nd}{4}|[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[\p{L}\p{N}_.]+'
           ) AS has_contact
    FROM orders
)
SELECT row_number() OVER in_file AS record_no,
       (1 + sum(n_lines) OVER in_file - n_lines)::BIGINT AS first_line,
       if(has_contact, 'pii', 'ok') AS status,
       order_id, order_date,
       if(has_contact, NULL, segment) AS segment,
       amount,
       if(has_contact, NULL, note) AS note
FROM records
WINDOW in_file AS (ORDER BY order_id)
