-- The plumes over each fire's detections, and the readings under those plumes.
WITH places AS (
    SELECT latitude, longitude FROM history_rows WHERE located
    UNION
    SELECT latitude, longitude FROM detect_nearest_fire WHERE fire_id IS NOT NULL
), sides AS (
    SELECT *, (b.x - a.x) * (latitude - a.y) - (b.y - a.y) * (longitude - a.x) AS side
    FROM places JOIN plume_edges ON latitude BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
    WHERE start_utc <= end_utc
), covered AS (
    SELECT DISTINCT latitude, longitude, file_id, pos, start_utc, end_utc
    FROM sides
    GROUP BY latitude, longitude, file_id, pos, start_utc, end_utc, polygon_no
    HAVING bool_or(side = 0 AND longitude BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))
        OR count(*) FILTER ((a.y > latitude) <> (b.y > latitude) AND side * (b.y - a.y) > 0) % 2 = 1
), fed AS (
    SELECT DISTINCT fire_id, file_id, pos, start_utc, end_utc
    FROM detect_nearest_fire JOIN covered USING (latitude, longitude)
    WHERE fire_id IS NOT NULL AND utc_ts BETWEEN start_utc - INTERVAL 24 HOUR AND end_utc
), beneath AS (
    SELECT fire_id, source, unit_id, utc_ts, aqi, count(*) OVER (PARTITION BY source, unit_id, utc_ts) AS fires
    FROM history_rows JOIN covered USING (latitude, longitude) JOIN fed USING (file_id, pos, start_utc, end_utc)
    WHERE utc_ts BETWEEN start_utc AND end_utc AND located
    GROUP BY fire_id, source, unit_id, utc_ts, aqi
), smoking AS (
    SELECT fire_id, count(*) AS plumes, min(start_utc) AS first_smoke, max(end_utc) AS last_smoke FROM fed GROUP BY ALL
)
SELECT fire_id, plumes, first_smoke, last_smoke,
       count(utc_ts) AS readings,
       count(DISTINCT (source, unit_id)) FILTER (utc_ts IS NOT NULL) AS units,
       count(*) FILTER (aqi > 100) AS unhealthy_readings,
       count(*) FILTER (fires > 1) AS shared_readings,
       max(aqi) AS max_aqi
FROM smoking LEFT JOIN beneath USING (fire_id)
GROUP BY ALL
