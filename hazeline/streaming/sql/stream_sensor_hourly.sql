-- Each sensor's distinct on-time samples per hour.
WITH samples AS (
    SELECT DISTINCT sensor_index, utc_ts, epa_pm25, greatest(epa_pm25, 0) AS pm25
    FROM sensor_rows
    WHERE sensor_index IS NOT NULL AND epa_pm25 IS NOT NULL
      AND utc_ts BETWEEN fetched_at - INTERVAL 250 MINUTE AND fetched_at
)
SELECT sensor_index, date_trunc('hour', utc_ts) AS hour_start, count(*) AS samples,
       avg(pm25) AS mean_pm25, min(pm25) AS min_pm25, max(pm25) AS max_pm25
FROM samples
GROUP BY ALL
