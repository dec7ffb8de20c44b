-- Each sector after its last smoke file, and how many of its files led to each action.
SELECT sector_id, last(file_id ORDER BY step) AS last_file_id, last(action ORDER BY step) AS last_action,
       last(table_file_id ORDER BY step) AS table_file_id, last(table_rows ORDER BY step) AS table_rows,
       last(held.last_end ORDER BY step) AS last_scan,
       count(*) FILTER (action = 'replaced') AS replaced_runs, count(*) FILTER (action = 'retained') AS retained_runs,
       count(*) FILTER (action = 'cleared') AS cleared_runs, count(*) FILTER (action = 'empty') AS empty_runs,
       count(*) FILTER (action = 'failed') AS failed_runs
FROM smoke_steps
GROUP BY sector_id
