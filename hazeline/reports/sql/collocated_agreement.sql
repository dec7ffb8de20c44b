-- How closely each sensor follows each permanent monitor within 1 km.
SELECT d.source, d.unit_id, other_id AS monitor_id, distance_km, count(*) AS hours,
       avg(s.pm25) AS sensor_mean, avg(m.pm25) AS monitor_mean, sqrt(avg((s.pm25 - m.pm25) ^ 2)) AS rmse,
       if(min(s.pm25) < max(s.pm25) AND min(m.pm25) < max(m.pm25), corr(s.pm25, m.pm25), NULL) AS correlation
FROM unit_distances d
JOIN hourly_readings s USING (source, unit_id)
JOIN hourly_readings m ON m.source = other_source AND m.unit_id = other_id AND m.hour_start = s.hour_start
WHERE d.source IN ('purple_air', 'clarity_sensors', 'airnow_sensors') AND other_source = 'permanent_monitors'
  AND distance_km <= 1 AND s.pm25 IS NOT NULL AND m.pm25 IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 24
