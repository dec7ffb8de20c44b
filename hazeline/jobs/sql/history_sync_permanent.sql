-- The history of the permanent monitors after all snapshots.
SELECT unit_id, utc_ts, latitude, longitude, timezone, raw_pm25, nowcast, aqi, site_name, deployment_type,
       device_type, instrument, aqsid, full_aqsid, latency_mins, status, created_at
FROM merge_steps
WHERE is_final AND source = 'permanent_monitors'
