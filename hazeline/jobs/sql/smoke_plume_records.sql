-- The first feature with each geometry in each smoke file whose features are all sound.
SELECT * EXCLUDE (kind, sound)
FROM smoke_features
QUALIFY bool_and(sound) OVER (PARTITION BY file_id)
    AND row_number() OVER (PARTITION BY file_id, kind, geom ORDER BY pos) = 1
