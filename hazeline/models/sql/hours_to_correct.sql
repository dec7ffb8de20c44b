-- The hours from 2025-11-01 on that each sound sensor shares with its nearest monitor within 1 km.
WITH partners AS (
    SELECT * FROM unit_distances
    WHERE source = 'purple_air' AND other_source = 'permanent_monitors' AND distance_km <= 1
    QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY distance_km, other_id) = 1
)
SELECT p.unit_id, s.hour_start, other_id AS monitor_id, s.raw_pm25 AS sensor_pm25, m.raw_pm25 AS monitor_pm25
FROM partners p
JOIN hourly_readings s USING (source, unit_id)
JOIN hourly_readings m ON m.source = other_source AND m.unit_id = other_id AND m.hour_start = s.hour_start
WHERE s.hour_start >= TIMESTAMP '2025-11-01' AND s.raw_pm25 IS NOT NULL AND m.raw_pm25 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM unit_outliers o WHERE o.unit_id = p.unit_id AND unit_status <> 0)
