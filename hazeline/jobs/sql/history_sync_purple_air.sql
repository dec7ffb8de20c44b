-- The history of the low-cost sensors after all snapshots.
SELECT unit_id, utc_ts, latitude, longitude, timezone, raw_pm25, nowcast, aqi, site_name, corrected_pm25,
       latency_mins, status, created_at
FROM merge_steps
WHERE is_final AND source = 'purple_air'
