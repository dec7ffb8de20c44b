-- The silences of more than 250 minutes.
WITH gaps AS (
    SELECT source, unit_id, utc_ts AS last_seen,
           lead(utc_ts) OVER (PARTITION BY source, unit_id ORDER BY utc_ts) AS next_seen,
           coalesce(next_seen, max(utc_ts) OVER ()) AS silent_until
    FROM reading_history
)
SELECT source, unit_id, last_seen, next_seen, date_sub('minute', last_seen, silent_until) AS gap_mins
FROM gaps
WHERE silent_until > last_seen + INTERVAL 250 MINUTE
