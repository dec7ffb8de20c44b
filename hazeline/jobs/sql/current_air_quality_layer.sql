-- The newest reading of every monitor and sensor, with display names and fault codes.
WITH candidates AS (
    SELECT * FROM monitor_current_tables
    UNION ALL BY NAME
    SELECT 'purple_air' AS feed, * REPLACE (unit_id::VARCHAR AS unit_id)
    FROM purple_air_load
    WHERE fetched_at = (SELECT max(fetched_at) FROM sensor_readings)
), newest AS (
    SELECT * FROM candidates
    WHERE unit_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    QUALIFY row_number() OVER (PARTITION BY feed, unit_id ORDER BY
        utc_ts DESC, nowcast DESC NULLS LAST, latitude DESC, longitude DESC, status DESC, site_name DESC NULLS LAST) = 1
)
SELECT feed, unit_id, latitude, longitude, utc_ts, nowcast, aqi,
       coalesce((SELECT max(unit_status) FROM unit_outliers o
                 WHERE o.unit_id = r.unit_id AND unit_status <> 0 AND feed IN ('purple_air', 'clarity', 'airnow')),
                status) AS status,
       if(feed = 'purple_air', (SELECT min(location_name) FROM sensor_names n WHERE n.unit_id = r.unit_id), site_name)
           AS site_name
FROM newest r
