-- The history of the mobile monitors after all snapshots.
SELECT unit_id, utc_ts, latitude, longitude, timezone, raw_pm25, nowcast, aqi, site_name, deployment_type,
       aqsid, full_aqsid, provider, status, created_at
FROM merge_steps
WHERE is_final AND source = 'mobile_monitors'
