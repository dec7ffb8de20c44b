-- The low-cost sensor rows that have a readable time.
SELECT fetched_at, sensor_index AS unit_id, latitude, longitude, utc_ts, epa_pm25 AS corrected_pm25,
       epa_nowcast AS nowcast, timezone, raw_pm25, aqi, date_sub('minute', utc_ts, fetched_at) AS latency_mins,
       CASE WHEN latency_mins <= 160 THEN 0 WHEN latency_mins <= 250 THEN 1 ELSE 2 END AS status
FROM sensor_rows
WHERE utc_ts IS NOT NULL
