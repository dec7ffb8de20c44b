-- The largest fire of each name with its attributes and bounds: the map's table of fire shapes, less the shapes.
WITH fires AS (
    SELECT fire_id, max(COLUMNS('irwin_id|incident_|cumulative_|last_modified')),
           min(list_min([p.x FOR p IN points])) AS minx, min(list_min([p.y FOR p IN points])) AS miny,
           max(list_max([p.x FOR p IN points])) AS maxx, max(list_max([p.y FOR p IN points])) AS maxy
    FROM (SELECT *, if(usable, flatten(flatten(geom)), NULL) AS points FROM perimeter_rows)
    WHERE fire_id IS NOT NULL
    GROUP BY fire_id
)
SELECT * FROM fires
QUALIFY row_number() OVER (PARTITION BY incident_name ORDER BY cumulative_acres DESC NULLS LAST, fire_id) = 1
