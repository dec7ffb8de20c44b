-- The detections in each web map tile.
SELECT zoom::INT AS zoom, least(floor((longitude + 180) / 360 * 2 ^ zoom), 2 ^ zoom - 1)::INT AS tile_x,
       floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 2 ^ zoom)::INT AS tile_y,
       count(*) AS detections, sum(frp) AS total_frp, max(utc_ts) AS last_ts
FROM detect_archive, range(13) zooms(zoom)
WHERE abs(latitude) <= 85
GROUP BY ALL
