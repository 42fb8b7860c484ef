WITH winners AS (
    SELECT * FROM extract_uploads
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY pushed_at DESC, upload_id DESC) = 1
),
applied AS (
    SELECT path,
           CASE WHEN upload_id IS NULL THEN 'untouched'
                WHEN w.content IS NULL THEN 'deleted'
                WHEN f.content IS NULL THEN 'added'
                WHEN f.content = w.content THEN 'unchanged'
                ELSE 'replaced' END AS action,
           upload_id,
           if(upload_id IS NULL, f.content, w.content) AS content
    FROM extract_files f
    FULL JOIN winners w USING (path)
)
SELECT path, action, upload_id, octet_length(content) AS n_bytes, sha256(content) AS content_sha256
FROM applied
