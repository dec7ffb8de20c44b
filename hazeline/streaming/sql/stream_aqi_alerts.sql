-- The alerts that open above an AQI of 150 and close at 100 or less, replayed one reading at a time.
WITH RECURSIVE newest AS (
    SELECT * FROM sensor_rows
    WHERE sensor_index IS NOT NULL AND epa_nowcast IS NOT NULL AND utc_ts <= fetched_at
    QUALIFY row_number() OVER (PARTITION BY sensor_index, fetched_at ORDER BY utc_ts DESC, epa_nowcast DESC) = 1
), taken AS (
    SELECT sensor_index, utc_ts, aqi, row_number() OVER (PARTITION BY sensor_index ORDER BY fetched_at) AS step
    FROM (SELECT * FROM newest
          QUALIFY coalesce(utc_ts > max(utc_ts) OVER (PARTITION BY sensor_index ORDER BY fetched_at
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
), replayed AS (
    SELECT *, if(aqi > 150, utc_ts, NULL) AS opened_ts, aqi > 150 AS is_open FROM taken WHERE step = 1
    UNION ALL
    SELECT t.*, CASE WHEN is_open THEN opened_ts WHEN t.aqi > 150 THEN t.utc_ts END, t.aqi > if(is_open, 100, 150)
    FROM replayed r JOIN taken t ON t.sensor_index = r.sensor_index AND t.step = r.step + 1
)
SELECT sensor_index, opened_ts, max(utc_ts) FILTER (NOT is_open) AS closed_ts, count(*) FILTER (is_open) AS readings,
       max(aqi) AS peak_aqi
FROM replayed
WHERE opened_ts IS NOT NULL
GROUP BY sensor_index, opened_ts
