-- The properties that each GeoJSON feed sent per day.
WITH listed AS (
    SELECT feed, fetched_at::DATE AS fetch_date, file_id, unnest(features) -> 'properties' AS p
    FROM (SELECT * FROM monitor_documents
          UNION ALL BY NAME SELECT 'detects' AS feed, * FROM detect_documents
          UNION ALL BY NAME SELECT 'smoke' AS feed, * FROM smoke_documents)
), totals AS (
    SELECT feed, fetch_date, count(*) AS features, count(DISTINCT file_id) AS files FROM listed GROUP BY ALL
), members AS (
    SELECT *, json_type(p, '/' || replace(replace(property, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(json_keys(p)) AS property FROM listed)
)
SELECT feed, fetch_date, property, count(*) AS features_with, count(*) FILTER (kind = 'NULL') AS null_values,
       count(*) FILTER (kind = 'VARCHAR') AS string_values, max(features) - count(*) AS features_without,
       max(files) - count(DISTINCT file_id) AS files_without
FROM members JOIN totals USING (feed, fetch_date)
GROUP BY ALL
