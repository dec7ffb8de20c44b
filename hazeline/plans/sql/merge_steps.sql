-- Every stored and offered row with what the merge made of it, replayed one snapshot at a time.
WITH RECURSIVE queued AS (
    SELECT *, row_number() OVER (PARTITION BY source, unit_id, utc_ts ORDER BY fetched_at NULLS FIRST, file_id) AS step,
           dense_rank() OVER (ORDER BY source, unit_id, utc_ts) AS key_no,
           {raw_pm25: raw_pm25, nowcast: nowcast, status: status} AS tracked
    FROM (SELECT * FROM history_rows
          UNION ALL BY NAME
          SELECT *, fetched_at AS created_at FROM merge_input WHERE unit_id IS NOT NULL AND variants = 1)
), replayed AS (
    SELECT key_no, step, if(fetched_at IS NULL, 'stored', 'inserted') AS outcome,
           tracked AS held, tracked AS held_before, step AS held_step
    FROM queued
    WHERE step = 1
    UNION ALL
    SELECT q.key_no, q.step, if(tracked IS DISTINCT FROM held, 'updated', 'unchanged'),
           if(tracked IS DISTINCT FROM held, tracked, held), held, if(tracked IS DISTINCT FROM held, q.step, held_step)
    FROM replayed r JOIN queued q ON q.key_no = r.key_no AND q.step = r.step + 1
)
SELECT *, step = max(held_step) OVER (PARTITION BY key_no) AS is_final
FROM queued JOIN replayed USING (key_no, step)
