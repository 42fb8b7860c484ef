WITH times AS (
    SELECT dataset, max(modified_at) AS data_at, max(written_at) AS page_at
    FROM boards
    JOIN board_sources USING (dataset)
    LEFT JOIN extract_files USING (path)
    LEFT JOIN published_reports USING (dataset)
    GROUP BY 1
)
SELECT *,
       CASE WHEN data_at IS NULL THEN 'no_data'
            WHEN page_at IS NULL THEN 'unpublished'
            WHEN page_at < data_at THEN 'page_behind'
            WHEN data_at < TIMESTAMP '2026-09-01' - INTERVAL 168 HOUR THEN 'data_stale'
            ELSE 'fresh' END AS status
FROM times
