-- The status document of every smoke run that didn't fail.
SELECT file_id, s.sector_id, strftime(fetched_at, '%Y-%m-%dT%H:%M:%SZ') AS last_checked,
       strftime(held.last_end, '%Y-%m-%dT%H:%M:%SZ') AS last_scan, strftime(held.last_end, '%Y-%m-%d') AS display_date,
       action = 'retained' AS is_fallback, table_rows AS features, staleness_hours,
       sha256_hash, source_last_modified, archived_geojson_key,
       strftime(first_start, '%Y-%m-%dT%H:%M:%SZ') AS start_utc_min,
       strftime(last_start, '%Y-%m-%dT%H:%M:%SZ') AS start_utc_max,
       strftime(first_end, '%Y-%m-%dT%H:%M:%SZ') AS end_utc_min,
       strftime(last_end, '%Y-%m-%dT%H:%M:%SZ') AS end_utc_max,
       strftime(fetched_at, 'status/archive/%Y/%m/%d/hms_status_%Y%m%d_%H%M%SZ.json') AS status_key
FROM smoke_steps s JOIN smoke_payload_archive USING (file_id)
WHERE NOT failed
