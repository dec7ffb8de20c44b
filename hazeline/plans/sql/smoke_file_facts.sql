-- Each smoke file: whether it fails, and the number and times of its plumes.
SELECT d.file_id, d.sector_id, d.fetched_at,
       features IS NULL OR d.file_id IN (SELECT file_id FROM smoke_features WHERE NOT sound) AS failed,
       count(pos) AS plumes, min(start_utc) AS first_start, max(start_utc) AS last_start,
       min(end_utc) AS first_end, max(end_utc) AS last_end
FROM smoke_documents d LEFT JOIN smoke_plume_records USING (file_id)
GROUP BY ALL
