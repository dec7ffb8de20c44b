-- Every replacement of a stored reading.
SELECT source, unit_id, utc_ts, (row_number() OVER (PARTITION BY key_no ORDER BY step))::INT AS change_no,
       fetched_at AS changed_at, held_before.raw_pm25 AS old_raw_pm25, raw_pm25 AS new_raw_pm25,
       held_before.nowcast AS old_nowcast, nowcast AS new_nowcast,
       held_before.status AS old_status, status AS new_status
FROM merge_steps
WHERE outcome = 'updated'
