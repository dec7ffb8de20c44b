-- The detections within 5 km of each high reading in the six hours before it.
WITH high AS (
    SELECT DISTINCT sensor_index, utc_ts, latitude, longitude
    FROM sensor_rows
    WHERE located AND sensor_index IS NOT NULL AND epa_nowcast > 35.4::DOUBLE
      AND utc_ts BETWEEN fetched_at - INTERVAL 250 MINUTE AND fetched_at
), matched AS (
    SELECT sensor_index, r.utc_ts, d.utc_ts AS detect_ts, (d.latitude, d.longitude, d.utc_ts) AS detection,
           2 * 6371 * asin(least(1, sqrt(sin(radians(d.latitude - r.latitude) / 2) ^ 2
               + cos(radians(r.latitude)) * cos(radians(d.latitude))
               * sin(radians(d.longitude - r.longitude) / 2) ^ 2))) AS km
    FROM high r JOIN detect_archive d ON d.latitude BETWEEN r.latitude - 0.05 AND r.latitude + 0.05
    WHERE d.utc_ts BETWEEN r.utc_ts - INTERVAL 6 HOUR AND r.utc_ts
)
SELECT sensor_index, utc_ts, count(DISTINCT detection) AS detections, min(km) AS nearest_km,
       max(detect_ts) AS last_detect_ts
FROM matched
WHERE km <= 5
GROUP BY sensor_index, utc_ts
