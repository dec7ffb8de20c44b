-- The detections up to 2025-11-06 in cells of 0.05 degrees.
WITH cells AS (
    SELECT floor(longitude * 20)::INT AS cell_x, floor(latitude * 20)::INT AS cell_y,
           strftime(max(utc_ts), '%Y-%m-%d') AS lsd, count(*) FILTER (utc_ts > TIMESTAMP '2025-11-03') AS last_72hr,
           count(*) AS detections, max(frp) AS max_frp
    FROM detect_archive
    WHERE utc_ts <= TIMESTAMP '2025-11-06'
    GROUP BY cell_x, cell_y
)
SELECT *, [[[{x: (cell_x + corner[1]) / 20, y: (cell_y + corner[2]) / 20}
             FOR corner IN [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]]] AS geom
FROM cells
