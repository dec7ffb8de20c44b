-- The air that was measured inside each outlook on its forecast day.
WITH last_versions AS (
    SELECT * FROM published_outlooks
    WHERE forecast_day IS NOT NULL
    QUALIFY objectid = max(objectid) OVER (PARTITION BY collection_id, forecast_day) AND bounded
), measured AS (
    SELECT *, timezone('US/Mountain', timezone('UTC', utc_ts))::DATE AS local_day
    FROM history_rows
    WHERE located AND nowcast IS NOT NULL
)
SELECT objectid, collection_id, forecast_day, count(nowcast) AS readings,
       count(DISTINCT source || '/' || unit_id) AS units, avg(nowcast) AS mean_nowcast, max(aqi) AS max_aqi
FROM last_versions LEFT JOIN measured ON local_day = forecast_day
    AND latitude BETWEEN least(south, north) AND greatest(south, north)
    AND longitude BETWEEN least(west, east) AND greatest(west, east)
GROUP BY ALL
