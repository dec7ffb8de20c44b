-- The stored readings that had a plume over them.
WITH sides AS (
    SELECT *, (b.x - a.x) * (latitude - a.y) - (b.y - a.y) * (longitude - a.x) AS side
    FROM (SELECT DISTINCT latitude, longitude FROM history_rows WHERE located)
    JOIN plume_edges ON latitude BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
), covered AS (
    SELECT DISTINCT latitude, longitude, file_id, pos, start_utc, end_utc, density_class
    FROM sides
    GROUP BY latitude, longitude, file_id, pos, start_utc, end_utc, density_class, polygon_no
    HAVING bool_or(side = 0 AND longitude BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))
        OR count(*) FILTER ((a.y > latitude) <> (b.y > latitude) AND side * (b.y - a.y) > 0) % 2 = 1
)
SELECT source, unit_id, utc_ts, pm25,
       CASE WHEN bool_or(density_class = 'Dense') THEN 'Dense' WHEN bool_or(density_class = 'Medium') THEN 'Medium'
            WHEN bool_or(density_class = 'Light') THEN 'Light' ELSE 'Other'
       END AS smoke_class,
       count(*) AS plumes
FROM history_rows JOIN covered USING (latitude, longitude)
WHERE utc_ts BETWEEN start_utc AND end_utc
GROUP BY source, unit_id, utc_ts, pm25
