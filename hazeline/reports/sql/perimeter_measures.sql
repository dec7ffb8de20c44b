-- A verdict on every outline, with its size, bounds and area.
WITH crossing AS (
    SELECT e.row_no
    FROM perimeter_edges e JOIN perimeter_edges f USING (row_no, polygon_no, ring_no)
    WHERE sign((e.b.x - e.a.x) * (f.a.y - e.a.y) - (e.b.y - e.a.y) * (f.a.x - e.a.x))
        * sign((e.b.x - e.a.x) * (f.b.y - e.a.y) - (e.b.y - e.a.y) * (f.b.x - e.a.x)) < 0
      AND sign((f.b.x - f.a.x) * (e.a.y - f.a.y) - (f.b.y - f.a.y) * (e.a.x - f.a.x))
        * sign((f.b.x - f.a.x) * (e.b.y - f.a.y) - (f.b.y - f.a.y) * (e.b.x - f.a.x)) < 0
      AND least(e.a.x, e.b.x) <= greatest(f.a.x, f.b.x) AND least(f.a.x, f.b.x) <= greatest(e.a.x, e.b.x)
), rings AS (
    SELECT row_no, polygon_no, ring_no, count(*) + 1 AS points,
           min(a.x) AS minx, min(a.y) AS miny, max(a.x) AS maxx, max(a.y) AS maxy,
           abs(sum((a.x - origin.x) * (b.y - origin.y) - (b.x - origin.x) * (a.y - origin.y))) / 2 AS area
    FROM perimeter_edges
    GROUP BY ALL
), measured AS (
    SELECT row_no, max(polygon_no)::INT AS polygons, (count(*) FILTER (ring_no > 1))::INT AS holes,
           sum(points)::BIGINT AS points, min(minx) AS minx, min(miny) AS miny, max(maxx) AS maxx, max(maxy) AS maxy,
           sum(if(ring_no = 1, area, -area)) AS net_area
    FROM rings
    GROUP BY row_no
)
SELECT fire_id, last_modified,
       CASE WHEN coalesce(len(geom), 0) = 0 THEN 'missing' WHEN NOT usable THEN 'malformed'
            WHEN row_no IN (SELECT row_no FROM crossing) THEN 'self_crossing' ELSE 'ok'
       END AS verdict,
       polygons, holes, points, minx, miny, maxx, maxy,
       if(row_no IN (SELECT row_no FROM crossing), NULL, net_area) AS area
FROM perimeter_rows LEFT JOIN measured USING (row_no)
