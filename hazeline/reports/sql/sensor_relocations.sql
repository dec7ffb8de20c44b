-- The snapshots in which a sensor stands more than 0.5 km from its last place.
WITH places AS (
    SELECT * FROM sensor_rows
    WHERE located AND sensor_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_index, fetched_at ORDER BY latitude DESC, longitude DESC) = 1
), moves AS (
    SELECT sensor_index, fetched_at, lag(fetched_at) OVER in_order AS previous_fetched_at,
           lag(latitude) OVER in_order AS from_latitude, lag(longitude) OVER in_order AS from_longitude,
           latitude AS to_latitude, longitude AS to_longitude
    FROM places
    WINDOW in_order AS (PARTITION BY sensor_index ORDER BY fetched_at)
)
SELECT *, 2 * 6371 * asin(least(1, sqrt(sin(radians(to_latitude - from_latitude) / 2) ^ 2
              + cos(radians(from_latitude)) * cos(radians(to_latitude))
              * sin(radians(to_longitude - from_longitude) / 2) ^ 2))) AS distance_km
FROM moves
WHERE previous_fetched_at IS NOT NULL AND distance_km > 0.5
