-- The sets of detections that chains of steps of at most 2 km and 12 hours join.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (ORDER BY utc_ts, latitude, longitude) AS node FROM detect_archive
), links AS (
    SELECT a.node, b.node AS other
    FROM numbered a JOIN numbered b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
    WHERE abs(date_sub('second', a.utc_ts, b.utc_ts)) <= 12 * 3600
      AND 2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
          + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) <= 2
), reached AS (
    SELECT node, node AS origin FROM links GROUP BY node HAVING node = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (node)
)
SELECT min(utc_ts) AS first_ts, arg_min(latitude, node) AS first_latitude, arg_min(longitude, node) AS first_longitude,
       max(utc_ts) AS last_ts, count(*) AS detections, sum(frp) AS total_frp,
       min(longitude) AS minx, min(latitude) AS miny, max(longitude) AS maxx, max(latitude) AS maxy
FROM numbered JOIN (SELECT node, min(origin) AS event FROM reached GROUP BY node) USING (node)
GROUP BY event
