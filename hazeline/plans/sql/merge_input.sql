-- The distinct rows that each snapshot brings to each history, and how many of them share a key.
WITH labelled AS (
    SELECT 'purple_air' AS source, r.* REPLACE (r.unit_id::VARCHAR AS unit_id), location_name AS site_name
    FROM purple_air_load r LEFT JOIN sensor_names n ON r.unit_id::VARCHAR = n.unit_id
    UNION ALL BY NAME
    SELECT 'permanent_monitors' AS source, * FROM airnow_load
    WHERE deployment_type <> 'Temporary' AND device_type <> 'Sensor'
    UNION ALL BY NAME
    SELECT 'airnow_sensors' AS source, 'AirNow' AS provider, * FROM airnow_load
    WHERE deployment_type <> 'Temporary' AND device_type = 'Sensor'
    UNION ALL BY NAME
    SELECT 'clarity_sensors' AS source, * FROM clarity_load
    UNION ALL BY NAME
    SELECT 'mobile_monitors' AS source, * EXCLUDE (latency_mins) FROM mobile_monitors_load
), versions AS (
    SELECT DISTINCT r.* EXCLUDE (pos, sector_id) REPLACE (
        round(latitude::VARCHAR::DECIMAL(38, 20), 5)::DOUBLE AS latitude,
        round(longitude::VARCHAR::DECIMAL(38, 20), 5)::DOUBLE AS longitude,
        coalesce(nullif(unit_status, 0), status) AS status)
    FROM labelled r LEFT JOIN unit_outliers o
        ON if(source IN ('purple_air', 'airnow_sensors', 'clarity_sensors'), r.unit_id, NULL) = o.unit_id
)
SELECT *, count(*) OVER (PARTITION BY source, fetched_at, file_id, unit_id, utc_ts) AS variants
FROM versions
