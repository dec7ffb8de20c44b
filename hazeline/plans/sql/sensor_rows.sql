-- Every row of the sensor feed with its time read, missing values as null, and its AQI.
WITH typed AS (
    SELECT sensor_index, fetched_at, timezone,
           if(isfinite(COLUMNS('.*itude|.*pm25|.*nowcast')), COLUMNS('.*itude|.*pm25|.*nowcast'), NULL) AS "\0",
           CASE WHEN regexp_full_match(utc_ts, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(utc_ts[:19] AS TIMESTAMP)
                     - coalesce(try_cast(ltrim(utc_ts[20:], '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
           END AS measured_at
    FROM sensor_readings
), indexed AS (
    SELECT typed.*, slope * (epa_nowcast - pm_low) + aqi_low AS exact_aqi
    FROM typed LEFT JOIN aqi_bands ON epa_nowcast > above AND epa_nowcast <= up_to
)
SELECT * EXCLUDE (measured_at, exact_aqi), measured_at AS utc_ts,
       if(exact_aqi % 1 = 0.5, 2 * round(exact_aqi / 2), round(exact_aqi))::BIGINT AS aqi,
       abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0) AS located
FROM indexed
