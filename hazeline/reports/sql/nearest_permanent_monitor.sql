-- The nearest permanent monitor within 50 km of every other unit.
SELECT source, unit_id, first(other_id ORDER BY d.distance_km, other_id) AS monitor_id,
       min(d.distance_km) AS distance_km, count(other_id) AS monitors_in_range
FROM unit_positions
LEFT JOIN (SELECT * FROM unit_distances WHERE other_source = 'permanent_monitors' AND distance_km <= 50) d
    USING (source, unit_id)
WHERE source <> 'permanent_monitors'
GROUP BY source, unit_id
