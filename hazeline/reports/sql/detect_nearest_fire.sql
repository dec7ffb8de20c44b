-- The nearest fire within 5 km that was active at the time of each detection.
WITH candidates AS (
    SELECT d.latitude, d.longitude, utc_ts, fire_id,
           2 * 6371 * asin(least(1, sqrt(sin(radians(f.latitude - d.latitude) / 2) ^ 2
               + cos(radians(d.latitude)) * cos(radians(f.latitude))
               * sin(radians(f.longitude - d.longitude) / 2) ^ 2))) AS km
    FROM detect_archive d JOIN fire_reports f ON f.latitude BETWEEN d.latitude - 0.05 AND d.latitude + 0.05
    WHERE located AND coalesce(start_time <= utc_ts, true) AND coalesce(last_updated >= utc_ts - INTERVAL 72 HOUR, true)
)
SELECT latitude, longitude, utc_ts, first(fire_id ORDER BY km, fire_id) AS fire_id, min(km) AS distance_km,
       count(DISTINCT fire_id) AS candidates
FROM detect_archive LEFT JOIN (SELECT * FROM candidates WHERE km <= 5) USING (latitude, longitude, utc_ts)
GROUP BY ALL
