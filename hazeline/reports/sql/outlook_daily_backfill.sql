-- The outlooks on the map at 03:00 UTC on nine days, which is the evening before in US/Mountain.
SELECT clock::DATE - 1 AS map_date, objectid, collection_id, forecast_day, count(*) OVER collection AS versions
FROM generate_series(TIMESTAMP '2025-10-29 03:00:00', TIMESTAMP '2025-11-06 03:00:00', INTERVAL 1 DAY) clocks(clock)
JOIN published_outlooks ON publication_time <= clock
WINDOW collection AS (PARTITION BY clock, collection_id)
QUALIFY objectid = max(objectid) OVER collection AND forecast_day >= map_date - 1
