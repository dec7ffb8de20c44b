-- The distinct detections of all files.
SELECT latitude, longitude, utc_ts, max(frp) AS frp, min(fetched_at) AS first_fetched_at, count(*) AS files,
       date_sub('minute', utc_ts, min(fetched_at)) AS delay_mins
FROM fire_detects_load
WHERE utc_ts IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
GROUP BY latitude, longitude, utc_ts
