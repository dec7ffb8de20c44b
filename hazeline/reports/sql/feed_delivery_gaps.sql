-- The stretches of more than 1.75 times a feed's usual interval in which a sector got no unbroken file,
-- and those from a sector's first fetch, if that was broken.
WITH files AS (
    SELECT *, max(fetched_at) OVER (PARTITION BY feed) AS last_fetch
    FROM (SELECT feed, sector_id, fetched_at, features, 1 AS hours FROM monitor_documents
          UNION ALL SELECT 'detects', sector_id, fetched_at, features, 6 FROM detect_documents
          UNION ALL SELECT 'smoke', sector_id, fetched_at, features, 3 FROM smoke_documents)
)
SELECT feed, sector_id, fetched_at AS last_seen,
       lead(fetched_at) OVER (PARTITION BY feed, sector_id ORDER BY fetched_at) AS next_seen,
       date_sub('minute', fetched_at, coalesce(next_seen, last_fetch)) AS gap_mins
FROM files
WHERE features IS NOT NULL
QUALIFY coalesce(next_seen, last_fetch) > fetched_at + to_minutes(105 * hours)
UNION ALL
SELECT feed, sector_id, NULL, min(fetched_at) FILTER (features IS NOT NULL) AS next_seen,
       date_sub('minute', min(fetched_at), coalesce(next_seen, last_fetch))
FROM files
GROUP BY feed, sector_id, last_fetch
HAVING next_seen IS DISTINCT FROM min(fetched_at)
