-- Every fire outline with a row number, missing sizes as null, and whether its geometry is usable.
SELECT * REPLACE (if(isfinite(cumulative_acres), cumulative_acres, NULL) AS cumulative_acres,
                  if(isfinite(cumulative_ha), cumulative_ha, NULL) AS cumulative_ha),
       row_number() OVER (ORDER BY fire_id, last_modified, geom) AS row_no,
       coalesce(list_min([coalesce(len(rings), 0) FOR rings IN geom]) > 0
           AND list_bool_and([coalesce(len(ring) >= 4 AND ring[1] = ring[-1], false) FOR ring IN flatten(geom)])
           AND list_bool_and([coalesce(isfinite(p.x + p.y), false) FOR p IN flatten(flatten(geom))]), false) AS usable
FROM fire_perimeters
