-- The keep-or-clear rule, replayed one file at a time. `held` describes the sector's table after the run.
WITH RECURSIVE queued AS (
    SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY fetched_at, file_id) AS step
    FROM smoke_file_facts
), replayed AS (
    SELECT DISTINCT sector_id, 0::BIGINT AS step, '' AS action, NULL::DOUBLE AS staleness_hours,
           NULL::STRUCT(file_id BIGINT, plumes BIGINT, last_end TIMESTAMP) AS held
    FROM queued
    UNION ALL
    SELECT sector_id, step, taken, CASE WHEN taken = 'replaced' THEN 0 WHEN taken <> 'failed' THEN age END,
           CASE WHEN taken = 'replaced' THEN {file_id: file_id, plumes: plumes, last_end: last_end}
                WHEN taken <> 'cleared' THEN held
           END
    FROM (SELECT q.*, held, (epoch_us(fetched_at) - epoch_us(held.last_end)) / 36000000 AS hundredths,
                 CASE WHEN hundredths < 0 THEN 0 WHEN hundredths % 1 = 0.5 THEN 2 * round(hundredths / 2)
                      ELSE round(hundredths)
                 END / 100 AS age,
                 CASE WHEN failed THEN 'failed' WHEN plumes > 0 THEN 'replaced' WHEN held IS NULL THEN 'empty'
                      WHEN age <= 24 THEN 'retained' ELSE 'cleared'
                 END AS taken
          FROM replayed r JOIN queued q ON q.sector_id = r.sector_id AND q.step = r.step + 1)
)
SELECT *, held.file_id AS table_file_id, coalesce(held.plumes, 0) AS table_rows
FROM queued JOIN replayed USING (sector_id, step)
