-- The detections that each fire's outlines cover.
WITH sides AS (
    SELECT *, (b.x - a.x) * (latitude - a.y) - (b.y - a.y) * (longitude - a.x) AS side
    FROM detect_archive JOIN perimeter_edges ON latitude BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
), covered AS (
    SELECT DISTINCT fire_id, latitude, longitude, utc_ts, frp
    FROM sides
    GROUP BY fire_id, latitude, longitude, utc_ts, frp, row_no, polygon_no
    HAVING bool_or(side = 0 AND longitude BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))
        OR count(*) FILTER ((a.y > latitude) <> (b.y > latitude) AND side * (b.y - a.y) > 0) % 2 = 1
), fires AS (
    SELECT fire_id, max(last_modified) AS mapped_at
    FROM perimeter_rows
    WHERE fire_id IS NOT NULL
    GROUP BY fire_id
    HAVING bool_or(usable)
)
SELECT fire_id, count(utc_ts) AS detections, min(utc_ts) AS first_ts, max(utc_ts) AS last_ts, sum(frp) AS total_frp,
       count(*) FILTER (utc_ts > mapped_at) AS after_mapping
FROM fires LEFT JOIN covered USING (fire_id)
GROUP BY fire_id
