-- Every monitor feature that has a readable time, with the columns of all four feeds.
WITH listed AS (
    SELECT feed, file_id, sector_id, fetched_at, unnest(features) AS feature,
           (generate_subscripts(features, 1) - 1)::INT AS pos
    FROM monitor_documents
), texts AS (
    SELECT *, feature -> 'properties' AS p, p ->> 'lastValidUTCTime' AS time_text,
           feed IN ('airsis', 'wrcc') AND NOT bool_or(json_exists(feature, '$.properties.deploymentType'))
               OVER (PARTITION BY file_id) AS all_temporary,
           list_transform(
               [feature ->> '$.geometry.coordinates[1]', feature ->> '$.geometry.coordinates[0]',
                p ->> '$."PM2.5_1hr"', p ->> '$."PM2.5_nowcast"'],
               lambda text: if(regexp_full_match(text, '[-+.\deE]+'), try_cast(text AS DOUBLE), NULL)) AS numbers
    FROM listed
), typed AS (
    SELECT feed, file_id, pos, sector_id, fetched_at, p ->> 'monitorID' AS unit_id,
           numbers[1] AS latitude, numbers[2] AS longitude,
           try_cast(time_text[:19] AS TIMESTAMP) + INTERVAL 1 HOUR
               - coalesce(try_cast(ltrim(time_text[20:], '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR) AS utc_ts,
           p ->> 'timezone' AS timezone,
           if(numbers[3] < 0, 0, numbers[3]) AS raw_pm25, if(numbers[4] < 0, 0, numbers[4]) AS nowcast,
           p ->> 'siteName' AS site_name, if(all_temporary, 'Temporary', p ->> 'deploymentType') AS deployment_type,
           p ->> 'deviceType' AS device_type, p ->> 'instrumentDescription' AS instrument,
           p ->> 'AQSID' AS aqsid, p ->> 'fullAQSID' AS full_aqsid
    FROM texts
    WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
), indexed AS (
    SELECT typed.*, slope * (nowcast - pm_low) + aqi_low AS exact_aqi
    FROM typed LEFT JOIN aqi_bands ON nowcast > above AND nowcast <= up_to
    WHERE utc_ts IS NOT NULL
)
SELECT * EXCLUDE (exact_aqi), if(exact_aqi % 1 = 0.5, 2 * round(exact_aqi / 2), round(exact_aqi))::BIGINT AS aqi,
       date_sub('minute', utc_ts, fetched_at) AS latency_mins,
       CASE WHEN latency_mins <= 160 THEN 0 WHEN latency_mins <= 250 THEN 1 ELSE 2 END AS status
FROM indexed
