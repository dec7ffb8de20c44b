-- Every feature of an unbroken smoke file, and whether its times and its shape are sound.
WITH listed AS (
    SELECT file_id, sector_id, fetched_at, unnest(features) AS feature,
           (generate_subscripts(features, 1) - 1)::INT AS pos
    FROM smoke_documents
), typed AS (
    SELECT *, feature ->> '$.geometry.type' AS kind,
           feature ->> '$.properties.Satellite' AS satellite, feature ->> '$.properties.Density' AS density,
           if(json_type(feature, '$.properties.Density') <> 'VARCHAR' OR density IN ('5', '10', '16', '27'),
              try_cast(density AS DOUBLE), NULL) AS code,
           CASE kind WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
                     WHEN 'MultiPolygon' THEN try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
           END AS polygons,
           list_transform([feature ->> '$.properties.Start', feature ->> '$.properties.End'], lambda text:
               CASE WHEN regexp_full_match(text, '\d{7} \d{3,4}') AND try_cast(text[5:7] AS INT) BETWEEN 1 AND 366
                    THEN make_timestamp(text[:4]::INT, 1, 1, 0, 0, 0) + to_days(text[5:7]::INT - 1)
                         + to_hours(text[9:10]::INT) + to_minutes(text[11:]::INT)
               END) AS times
    FROM listed
)
SELECT file_id, pos, sector_id, fetched_at, satellite, density,
       CASE WHEN trim(density) ILIKE 'light%' OR code = 5 THEN 'Light'
            WHEN trim(density) ILIKE 'med%' OR code IN (10, 16) THEN 'Medium'
            WHEN trim(density) ILIKE 'dense%' OR code = 27 THEN 'Dense'
            ELSE coalesce(density, 'None')
       END AS density_class,
       times[1] AS start_utc, times[2] AS end_utc,
       [[[{x: xy[1], y: xy[2]} FOR xy IN ring] FOR ring IN rings] FOR rings IN polygons] AS geom, kind,
       coalesce(list_count(times) = 2 AND list_min([coalesce(len(rings), 0) FOR rings IN geom]) > 0
           AND list_bool_and([coalesce(len(ring) >= 4 AND ring[1] = ring[-1], false) FOR ring IN flatten(geom)])
           AND list_bool_and([coalesce(isfinite(p.x + p.y), false) FOR p IN flatten(flatten(geom))]), false) AS sound
FROM typed
