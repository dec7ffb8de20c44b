-- Each unit's air per local day.
SELECT source, unit_id, coalesce(local_ts, utc_ts)::DATE AS local_date, count(pm25) AS hours, avg(pm25) AS mean_pm25,
       max(pm25) AS max_pm25, max(aqi) AS max_aqi, count(*) FILTER (aqi > 100) AS unhealthy_hours,
       count(pm25) >= 18 AS complete
FROM hourly_readings JOIN history_local_time USING (source, unit_id, utc_ts)
GROUP BY ALL
