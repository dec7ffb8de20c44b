-- The detections per half-degree cell in six-hour windows that start every two hours.
SELECT floor(longitude * 2)::INT AS cell_x, floor(latitude * 2)::INT AS cell_y,
       time_bucket(INTERVAL 2 HOUR, utc_ts) - to_hours(back) AS window_start,
       window_start + INTERVAL 6 HOUR AS window_end, count(*) AS detections, max(frp) AS max_frp
FROM detect_archive, (VALUES (0), (2), (4)) shifts(back)
GROUP BY cell_x, cell_y, window_start
