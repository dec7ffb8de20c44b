-- Every edge, from point a to point b, of every plume.
WITH polygons AS (
    SELECT * EXCLUDE (geom), generate_subscripts(geom, 1) AS polygon_no, unnest(geom) AS rings FROM smoke_plume_records
), rings AS (
    SELECT * EXCLUDE (rings), unnest(rings) AS ring FROM polygons
)
SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
FROM rings
