-- Each unit's latest row in each clock hour.
SELECT *, date_trunc('hour', utc_ts) AS hour_start, if(pm25 < 0, 0, pm25) AS clamped_pm25
FROM history_rows
QUALIFY row_number() OVER (PARTITION BY source, unit_id, hour_start ORDER BY utc_ts DESC) = 1
