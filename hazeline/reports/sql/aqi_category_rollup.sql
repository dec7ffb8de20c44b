-- Readings and units by source, day and category, with subtotals.
SELECT bit_count(grouping(source, reading_date, category))::INT AS level, source, reading_date, category,
       count(*) AS readings, count(DISTINCT unit) AS units, max(aqi) AS max_aqi
FROM (SELECT *, utc_ts::DATE AS reading_date, (source, unit_id) AS unit FROM history_rows)
GROUP BY ROLLUP (source, reading_date, category)
HAVING count(*) > 0
