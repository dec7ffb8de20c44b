-- The AQI and its category for every stored NowCast value.
SELECT nowcast, aqi, category, count(*) AS readings FROM history_rows WHERE nowcast IS NOT NULL GROUP BY ALL
