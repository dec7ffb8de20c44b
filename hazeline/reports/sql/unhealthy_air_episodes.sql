-- The spells of three or more consecutive hours with an AQI above 100.
WITH unhealthy AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY source, unit_id ORDER BY hour_start)) AS spell
    FROM hourly_readings
    WHERE aqi > 100
)
SELECT source, unit_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours,
       max(aqi) AS peak_aqi, first(hour_start ORDER BY aqi DESC, hour_start) AS peak_hour, avg(nowcast) AS mean_nowcast
FROM unhealthy
GROUP BY source, unit_id, spell
HAVING count(*) >= 3
