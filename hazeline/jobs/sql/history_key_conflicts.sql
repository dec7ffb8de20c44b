-- The keys that the merges refuse, snapshot by snapshot.
SELECT DISTINCT source, fetched_at, file_id, unit_id, utc_ts,
       if(unit_id IS NULL, 'no_unit', 'conflict') AS reason, variants
FROM merge_input
WHERE unit_id IS NULL OR variants > 1
