-- The history of the low-cost sensors, with how often each row was replaced.
SELECT unit_id, utc_ts, raw_pm25, corrected_pm25, nowcast, status, created_at,
       count(*) FILTER (outcome = 'updated') OVER (PARTITION BY key_no) AS changes
FROM merge_steps
WHERE source = 'purple_air'
QUALIFY is_final
