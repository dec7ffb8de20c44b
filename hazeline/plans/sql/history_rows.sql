-- Every stored reading with missing values as null, its best PM2.5 value, its AQI and the AQI's category.
WITH typed AS (
    SELECT * EXCLUDE (latitude, longitude, raw_pm25, corrected_pm25, nowcast),
           if(isfinite(COLUMNS('.*itude|.*pm25|.*nowcast')), COLUMNS('.*itude|.*pm25|.*nowcast') + 0.0, NULL) AS "\0"
    FROM reading_history
), indexed AS (
    SELECT typed.*, slope * (nowcast - pm_low) + aqi_low AS exact_aqi
    FROM typed LEFT JOIN aqi_bands ON nowcast > above AND nowcast <= up_to
)
SELECT * EXCLUDE (exact_aqi),
       if(source = 'purple_air', corrected_pm25, raw_pm25) AS pm25,
       if(exact_aqi % 1 = 0.5, 2 * round(exact_aqi / 2), round(exact_aqi))::BIGINT AS aqi,
       CASE WHEN aqi <= 50 THEN 'good' WHEN aqi <= 100 THEN 'moderate' WHEN aqi <= 150 THEN 'sensitive'
            WHEN aqi <= 200 THEN 'unhealthy' WHEN aqi <= 300 THEN 'very_unhealthy' WHEN aqi > 300 THEN 'hazardous'
            ELSE 'unknown'
       END AS category,
       abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0) AS located
FROM indexed
