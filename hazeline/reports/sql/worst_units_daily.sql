-- The ten units with the highest NowCast per source and day.
WITH peaks AS (
    SELECT *, utc_ts::DATE AS reading_date
    FROM history_rows
    WHERE nowcast IS NOT NULL AND status IN (0, 1, 2)
    QUALIFY row_number() OVER (PARTITION BY source, unit_id, reading_date ORDER BY nowcast DESC, utc_ts) = 1
)
SELECT source, reading_date,
       (row_number() OVER (PARTITION BY source, reading_date ORDER BY nowcast DESC, unit_id))::INT AS place,
       unit_id, site_name, nowcast AS peak_nowcast, aqi AS peak_aqi, utc_ts AS peak_ts
FROM peaks
QUALIFY place <= 10
