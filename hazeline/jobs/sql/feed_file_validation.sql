-- A verdict on every fetched file.
WITH files AS (
    SELECT 'monitor_files' AS table_name, * FROM monitor_documents
    UNION ALL BY NAME SELECT 'detect_files' AS table_name, * FROM detect_documents
    UNION ALL BY NAME SELECT 'smoke_files' AS table_name, * FROM smoke_documents
    UNION ALL BY NAME SELECT 'exclusion_files' AS table_name, *, items AS features FROM exclusion_documents
)
SELECT table_name, file_id, sector_id, fetched_at,
       CASE WHEN body IS NULL THEN 'missing' WHEN features IS NULL THEN 'broken' WHEN document <> body THEN 'recovered'
            WHEN len(features) = 0 THEN 'empty' ELSE 'ok'
       END AS verdict,
       len(features) AS elements, strlen(body) AS body_bytes,
       file_id > min(file_id) OVER copies AS redelivered
FROM files
WINDOW copies AS (PARTITION BY table_name, sector_id, fetched_at, feed, list_name, last_modified, body)
