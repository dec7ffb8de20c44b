-- What the keep-or-clear rule decided at each file.
SELECT file_id, sector_id, fetched_at, action, staleness_hours, table_file_id, table_rows FROM smoke_steps
