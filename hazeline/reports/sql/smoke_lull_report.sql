-- Empty smoke files inside and outside the nightly lull.
SELECT sector_id, hour(fetched_at) BETWEEN 2 AND 15 AS in_lull, count(*) AS files,
       count(*) FILTER (failed) AS failed_files, count(*) FILTER (NOT failed AND plumes = 0) AS empty_files,
       empty_files / nullif(files - failed_files, 0) AS empty_share
FROM smoke_file_facts
GROUP BY sector_id, in_lull
