-- Hourly PM2.5 in cells of 0.1 degrees, from the units within 10 km of each centre.
WITH cells AS (
    SELECT source, unit_id, cell_x::INT AS cell_x, (floor(latitude * 10) + up)::INT AS cell_y,
           (cell_y + 0.5) / 10 AS y, (cell_x + 0.5) / 10 AS x,
           2 * 6371 * asin(least(1, sqrt(sin(radians(y - latitude) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(y)) * sin(radians(x - longitude) / 2) ^ 2))) AS km
    FROM unit_positions, range(-1800, 1800) across(cell_x), range(-1, 2) upward(up)
    WHERE cell_y BETWEEN -900 AND 899
)
SELECT hour_start, cell_x, cell_y, count(*) AS units,
       sum(clamped_pm25 / greatest(km, 0.1) ^ 2) / sum(1 / greatest(km, 0.1) ^ 2) AS pm25
FROM hourly_readings r JOIN cells USING (source, unit_id)
WHERE km <= 10 AND r.pm25 IS NOT NULL AND status IN (0, 1, 2)
GROUP BY ALL
