-- The monitoring record of every smoke run that didn't fail.
SELECT file_id, s.sector_id, epoch_us(s.fetched_at) // 1000 AS timestamp_ms, table_rows AS feature_count,
       count(*) FILTER (density_class = 'Light') AS light_count,
       count(*) FILTER (density_class = 'Medium') AS medium_count,
       count(*) FILTER (density_class = 'Dense') AS dense_count,
       coalesce(staleness_hours, 0) AS age_hours, (action = 'cleared')::INT AS table_truncated
FROM smoke_steps s LEFT JOIN smoke_plume_records USING (file_id)
WHERE NOT failed
GROUP BY ALL
