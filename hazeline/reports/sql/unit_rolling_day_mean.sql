-- The trailing 24-hour mean and peak of every hourly reading.
SELECT r.source, r.unit_id, r.hour_start, count(past.pm25) AS hours,
       if(count(past.pm25) >= 18, avg(past.clamped_pm25), NULL) AS mean_24h,
       if(count(past.pm25) >= 18, max(past.clamped_pm25), NULL) AS max_24h
FROM hourly_readings r JOIN hourly_readings past USING (source, unit_id)
WHERE date_sub('hour', past.hour_start, r.hour_start) BETWEEN 0 AND 23
GROUP BY ALL
