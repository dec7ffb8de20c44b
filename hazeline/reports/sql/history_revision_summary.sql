-- How often, by how much and how late each unit's readings were revised.
SELECT source, unit_id, count(*) AS changes, count(DISTINCT utc_ts) AS readings_changed,
       count(*) FILTER (old_raw_pm25 IS DISTINCT FROM new_raw_pm25) AS raw_changes,
       count(*) FILTER (old_nowcast IS DISTINCT FROM new_nowcast) AS nowcast_changes,
       count(*) FILTER (old_status IS DISTINCT FROM new_status) AS status_changes,
       count(*) FILTER ((old_raw_pm25, old_nowcast) IS NOT DISTINCT FROM (new_raw_pm25, new_nowcast)) AS status_only,
       max(abs(new_raw_pm25 - old_raw_pm25)) AS max_raw_shift,
       max(date_sub('minute', utc_ts, changed_at)) AS max_delay_mins
FROM history_changelog
GROUP BY source, unit_id
