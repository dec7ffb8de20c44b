-- The entries of the lists of fault codes and display names that need attention.
WITH known AS (
    SELECT unit_id FROM reading_history
    UNION SELECT sensor_index::VARCHAR FROM sensor_readings
    UNION SELECT unnest(features) ->> '$.properties.monitorID' FROM monitor_documents
), listed AS (
    SELECT 'unit_outliers' AS list_name, unit_id, count(*) AS entries,
           count(DISTINCT coalesce(unit_status, 0)) AS variants
    FROM unit_outliers GROUP BY unit_id
    UNION ALL
    SELECT 'sensor_names', unit_id, count(*), count(DISTINCT [location_name]) FROM sensor_names GROUP BY unit_id
), matched AS (
    SELECT *, (SELECT min(k.unit_id) FROM known k
               WHERE variants = 1 AND ltrim(trim(k.unit_id, ' '), '0') = ltrim(trim(l.unit_id, ' '), '0')) AS likely
    FROM listed l
    WHERE variants > 1 OR NOT EXISTS (SELECT 1 FROM known k WHERE k.unit_id = l.unit_id)
)
SELECT list_name, unit_id,
       CASE WHEN unit_id IS NULL THEN 'no_id' WHEN variants > 1 THEN 'conflicting'
            WHEN likely IS NULL THEN 'unknown_unit' ELSE 'near_miss'
       END AS finding,
       entries, variants, likely AS likely_unit_id
FROM matched
