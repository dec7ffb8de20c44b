-- Every sensor, whether the outlier list calls it faulty, and whether it is held out of training.
SELECT sensor_index, (count(*) FILTER (unit_status <> 0) > 0)::INT AS label, sensor_index % 5 = 0 AS held_out
FROM sensor_readings LEFT JOIN unit_outliers ON unit_id = sensor_index::VARCHAR
WHERE sensor_index IS NOT NULL
GROUP BY sensor_index
