-- Every edge, from point a to point b, of every usable fire outline.
WITH polygons AS (
    SELECT fire_id, row_no, generate_subscripts(geom, 1) AS polygon_no, unnest(geom) AS rings
    FROM perimeter_rows
    WHERE usable
), rings AS (
    SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons
)
SELECT * EXCLUDE (ring), ring[1] AS origin, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
FROM rings
