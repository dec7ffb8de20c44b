-- The checksum, size and archive key of every unbroken smoke file.
SELECT file_id, sector_id, sha256(body) AS sha256_hash, strlen(body) AS content_length,
       strftime(last_modified, '%Y-%m-%dT%H:%M:%SZ') AS source_last_modified,
       strftime(fetched_at, 'hms/archive/%Y/%m/%d/smoke_%Y%m%d_%H%M%SZ.geojson') AS archived_geojson_key,
       body IS NOT DISTINCT FROM lag(body) OVER (PARTITION BY sector_id ORDER BY fetched_at, file_id) AS unchanged
FROM smoke_documents
WHERE features IS NOT NULL
