-- The runs of one raw value with at least four readings over six hours.
WITH marked AS (
    SELECT *, raw_pm25 IS DISTINCT FROM lag(raw_pm25) OVER in_order AS starts,
           lead(utc_ts) OVER in_order IS NULL AS is_last
    FROM sensor_final_readings
    WHERE raw_pm25 IS NOT NULL
    WINDOW in_order AS (PARTITION BY sensor_index ORDER BY utc_ts)
)
SELECT sensor_index, min(utc_ts) AS first_ts, max(utc_ts) AS last_ts, raw_pm25, count(*) AS readings,
       bool_or(is_last) AS ongoing
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensor_index ORDER BY utc_ts) AS run FROM marked)
GROUP BY sensor_index, run, raw_pm25
HAVING readings >= 4 AND last_ts >= first_ts + INTERVAL 6 HOUR
