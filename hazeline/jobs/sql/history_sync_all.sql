-- The rows that the merges of each history affected.
SELECT source, run_order, count(*) FILTER (outcome = 'stored') AS stored_rows,
       count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'unchanged') AS unchanged, inserted + updated AS rows_affected,
       count(*) FILTER (is_final) AS final_rows
FROM (VALUES ('purple_air', 1), ('permanent_monitors', 2), ('airnow_sensors', 3), ('clarity_sensors', 4),
             ('mobile_monitors', 5)) sources(source, run_order)
LEFT JOIN merge_steps USING (source)
GROUP BY source, run_order
