-- The plumes that each sector's table holds after its last file.
WITH sectors AS (
    SELECT last(table_file_id ORDER BY step) AS file_id,
           last(plumes = 0 ORDER BY step) FILTER (NOT failed) AS is_fallback
    FROM smoke_steps
    GROUP BY sector_id
)
SELECT sector_id, file_id, pos, satellite, density, start_utc, end_utc, geom, is_fallback
FROM smoke_plume_records JOIN sectors USING (file_id)
