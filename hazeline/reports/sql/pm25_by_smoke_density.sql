-- Trusted PM2.5 under each class of smoke and under clear skies.
SELECT source, coalesce(s.smoke_class, 'Clear') AS smoke_class, count(*) AS readings, count(DISTINCT unit_id) AS units,
       avg(r.pm25) AS mean_pm25, list_sort(list(r.pm25))[(count(*) + 1) // 2] AS median_pm25,
       count(*) FILTER (r.pm25 > 35.4::DOUBLE) / count(*) AS share_above
FROM history_rows r LEFT JOIN readings_under_smoke s USING (source, unit_id, utc_ts)
WHERE located AND r.pm25 IS NOT NULL AND status IN (0, 1, 2)
GROUP BY source, s.smoke_class
