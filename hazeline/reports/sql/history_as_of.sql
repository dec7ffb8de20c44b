-- The histories as they stood at noon on 2025-11-04.
WITH writes AS (
    SELECT *, coalesce(fetched_at > TIMESTAMP '2025-11-04 12:00:00', false) AS is_later,
           count(*) FILTER (is_later) OVER (PARTITION BY key_no) AS later_changes
    FROM merge_steps
    WHERE outcome <> 'unchanged'
)
SELECT source, unit_id, utc_ts, raw_pm25, nowcast, status, created_at, later_changes
FROM writes
WHERE NOT is_later
QUALIFY row_number() OVER (PARTITION BY key_no ORDER BY step DESC) = 1
