-- The local time and the point of every stored reading.
WITH zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%'
      AND (len(name) <> 3 OR regexp_full_match(name, '[CEMW]ET|[EHM]ST|GMT|PRC|RO[CK]|UCT|UTC'))
)
SELECT source, unit_id, utc_ts, timezone(name, timezone('UTC', utc_ts)) AS local_ts,
       date_sub('minute', utc_ts, local_ts)::INT AS offset_mins,
       CASE WHEN located THEN {x: longitude, y: latitude} END AS point
FROM history_rows LEFT JOIN zones ON name = timezone
