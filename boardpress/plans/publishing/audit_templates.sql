WITH usage AS (
    SELECT template_name,
           count(*) FILTER (dataset IN (SELECT dataset FROM board_sources)) AS n_data,
           count(*) FILTER (dataset NOT IN (SELECT dataset FROM board_sources)) AS n_static
    FROM boards
    GROUP BY template_name
)
SELECT template_name,
       CASE
           WHEN template IS NULL THEN 'missing'
           WHEN n_data IS NULL THEN 'unused'
           WHEN n_data > 0 AND NOT contains(template, '__BAKED_CSV__') THEN 'no_marker'
           WHEN n_static > 0 AND regexp_matches(template, '__BAKED_CSV__|__BUILD_ID__') THEN 'marker_left'
           WHEN NOT contains(template, '<script') THEN 'no_script'
           WHEN n_data > 0 AND NOT contains(template, '})(''__BAKED_CSV__'')') THEN 'marker_misplaced'
           ELSE 'ok'
       END AS status,
       coalesce(n_data, 0) AS n_data_boards,
       coalesce(n_static, 0) AS n_static_boards,
       strlen(template) AS n_bytes,
       sha256(template) AS content_sha256
FROM usage FULL JOIN board_templates USING (template_name)
