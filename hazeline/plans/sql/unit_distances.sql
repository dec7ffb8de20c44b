-- The great-circle distance from every unit to every other.
SELECT a.source, a.unit_id, b.source AS other_source, b.unit_id AS other_id,
       2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2)))
           AS distance_km
FROM unit_positions a JOIN unit_positions b ON (a.source, a.unit_id) <> (b.source, b.unit_id)
