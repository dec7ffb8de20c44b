-- The reports that name their fire, with missing sizes as null.
SELECT * REPLACE (if(isfinite(cumulative_acres), cumulative_acres, NULL) AS cumulative_acres),
       abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0) AS located
FROM fire_points
WHERE fire_id IS NOT NULL
