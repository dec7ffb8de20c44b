-- The hourly readings from 2025-11-01 on that have another six hours later.
SELECT source, unit_id, r.hour_start, r.clamped_pm25 AS current_pm25, later.clamped_pm25 AS actual_pm25
FROM hourly_readings r JOIN hourly_readings later USING (source, unit_id)
WHERE later.hour_start = r.hour_start + INTERVAL 6 HOUR AND r.hour_start >= TIMESTAMP '2025-11-01'
  AND r.pm25 IS NOT NULL AND later.pm25 IS NOT NULL
