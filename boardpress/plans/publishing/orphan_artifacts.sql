SELECT 'page' AS kind, dataset AS item, strlen(html) AS n_bytes
FROM published_reports
ANTI JOIN boards USING (dataset)
UNION ALL
SELECT 'file', path, octet_length(content)
FROM extract_files
WHERE path NOT IN (SELECT path FROM board_sources JOIN boards USING (dataset))
UNION ALL
SELECT 'template', template_name, strlen(template)
FROM board_templates
ANTI JOIN boards USING (template_name)
