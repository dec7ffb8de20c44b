-- How often each unit is far from the median of the units within 5 km.
WITH medians AS (
    SELECT d.source, d.unit_id, hour_start, list_sort(list(pm25))[(count(*) + 1) // 2] AS middle
    FROM unit_distances d JOIN hourly_readings n ON n.source = other_source AND n.unit_id = other_id
    WHERE distance_km <= 5 AND pm25 IS NOT NULL
    GROUP BY d.source, d.unit_id, hour_start
    HAVING count(*) >= 3
), checked AS (
    SELECT source, unit_id, pm25 > 2 * middle + 10 AS too_high, middle > 2 * pm25 + 10 AS too_low
    FROM hourly_readings JOIN medians USING (source, unit_id, hour_start)
    WHERE pm25 IS NOT NULL
)
SELECT source, unit_id, count(*) AS checked_hours, count(*) FILTER (too_high) AS high_hours,
       count(*) FILTER (too_low AND NOT too_high) AS low_hours,
       (high_hours + low_hours) / checked_hours AS outlier_share
FROM checked
GROUP BY source, unit_id
