-- Whether each fire's reports and outlines agree.
WITH sides AS (
    SELECT *, (b.x - a.x) * (latitude - a.y) - (b.y - a.y) * (longitude - a.x) AS side
    FROM (SELECT DISTINCT fire_id, latitude, longitude FROM fire_reports WHERE located)
    JOIN perimeter_edges USING (fire_id)
    WHERE latitude BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
), covered AS (
    SELECT fire_id
    FROM sides
    GROUP BY fire_id, latitude, longitude, row_no, polygon_no
    HAVING bool_or(side = 0 AND longitude BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))
        OR count(*) FILTER ((a.y > latitude) <> (b.y > latitude) AND side * (b.y - a.y) > 0) % 2 = 1
), both_tables AS (
    SELECT fire_id, cumulative_acres, true AS is_point, has_perimeter, located FROM fire_reports
    UNION ALL BY NAME
    SELECT fire_id, cumulative_acres, false AS is_point, usable FROM perimeter_rows WHERE fire_id IS NOT NULL
)
SELECT fire_id,
       CASE WHEN bool_and(is_point) THEN 'point_only' WHEN bool_or(is_point) THEN 'both' ELSE 'perimeter_only'
       END AS presence,
       max(cumulative_acres) FILTER (is_point) AS point_acres,
       max(cumulative_acres) FILTER (NOT is_point) AS perimeter_acres,
       count(*) FILTER (has_perimeter) > 0 AS flagged, count(*) FILTER (usable) > 0 AS mapped,
       bool_or(is_point) AND flagged <> mapped AS flag_wrong,
       CASE WHEN mapped AND bool_or(located) THEN fire_id IN (SELECT fire_id FROM covered) END AS point_inside
FROM both_tables
GROUP BY fire_id
