-- Each detection file's latest detection at each rounded position.
WITH listed AS (
    SELECT file_id, sector_id, fetched_at, unnest(features) -> 'properties' AS p,
           (generate_subscripts(features, 1) - 1)::INT AS pos,
           list_distinct(flatten([json_keys(feature, '$.properties') FOR feature IN features])) AS sent
    FROM detect_documents
), typed AS (
    SELECT *, p ->> 'YearDay' AS year_day, 'YearDay' IN sent AND 'Time' IN sent AS is_timed,
           list_transform([p ->> 'Lat', p ->> 'Lon', p ->> 'FRP', p ->> 'Time'],
               lambda text: if(regexp_full_match(text, '[-+.\deE]+'), try_cast(text AS DOUBLE), NULL)) AS numbers,
           list_transform([numbers[1] * 10000, numbers[2] * 10000, if(numbers[3] < -1, 1, numbers[3]) * 100],
               lambda scaled: if(abs(scaled % 1) = 0.5, 2 * round(scaled / 2), round(scaled)) + 0.0) AS whole,
           numbers[4] AS clock
    FROM listed
    WHERE len(sent) > 0
)
SELECT file_id, pos, sector_id, fetched_at, whole[1] / 10000 AS latitude, whole[2] / 10000 AS longitude,
       CASE WHEN regexp_full_match(year_day, '\d{7}') AND try_cast(year_day[5:] AS INT) BETWEEN 1 AND 366
                 AND clock BETWEEN 0 AND 9999 AND clock % 1 = 0
            THEN make_timestamp(year_day[:4]::INT, 1, 1, 0, 0, 0) + to_days(year_day[5:]::INT - 1)
                 + to_hours(clock::INT // 100) + to_minutes(clock::INT % 100)
       END AS utc_ts,
       if('FRP' IN sent, whole[3] / 100, 0) AS frp,
       if('Source' IN sent, p ->> 'Source', 'Unknown') AS source,
       if('Satellite' IN sent, p ->> 'Satellite', 'Unknown') AS satellite
FROM typed
WHERE utc_ts IS NOT NULL OR NOT is_timed
QUALIFY row_number() OVER (PARTITION BY file_id, latitude, longitude ORDER BY utc_ts DESC, pos DESC) = 1
