-- The readings of all four monitor feeds.
SELECT feed, file_id, pos, sector_id, fetched_at, unit_id, latitude, longitude, utc_ts, raw_pm25, nowcast, aqi,
       latency_mins, status
FROM monitor_rows
WHERE feed IN ('airnow', 'clarity', 'airsis', 'wrcc')
