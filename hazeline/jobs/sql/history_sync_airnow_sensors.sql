-- The history of the agency feed's sensors after all snapshots.
SELECT unit_id, utc_ts, latitude, longitude, timezone, raw_pm25, nowcast, aqi, site_name, deployment_type,
       device_type, instrument, aqsid, full_aqsid, provider, latency_mins, status, created_at
FROM merge_steps
WHERE is_final AND source = 'airnow_sensors'
