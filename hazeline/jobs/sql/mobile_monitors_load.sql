-- The readings of all snapshots of both mobile fleets.
SELECT file_id, pos, sector_id, fetched_at, unit_id, latitude, longitude, utc_ts, timezone, raw_pm25, nowcast,
       site_name, upper(feed) AS provider, deployment_type, aqsid, full_aqsid, aqi, latency_mins, status
FROM monitor_rows
WHERE feed IN ('airsis', 'wrcc')
