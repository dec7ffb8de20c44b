-- The NowCast of every hourly reading, from the last twelve hours.
WITH aged AS (
    SELECT r.source, r.unit_id, r.hour_start, r.nowcast, past.clamped_pm25 AS pm25,
           date_sub('hour', past.hour_start, r.hour_start) AS age
    FROM hourly_readings r JOIN hourly_readings past USING (source, unit_id)
    WHERE age BETWEEN 0 AND 11
), weighted AS (
    SELECT *, if(max(pm25) OVER recent = 0, 1, greatest(min(pm25) OVER recent / max(pm25) OVER recent, 0.5)) ^ age
                  AS weight
    FROM aged
    WINDOW recent AS (PARTITION BY source, unit_id, hour_start)
)
SELECT source, unit_id, hour_start, count(pm25) AS hours,
       if(count(pm25) FILTER (age <= 2) >= 2, sum(pm25 * weight) / sum(weight) FILTER (pm25 IS NOT NULL), NULL)
           AS computed_nowcast,
       nowcast AS stored_nowcast
FROM weighted
GROUP BY ALL
