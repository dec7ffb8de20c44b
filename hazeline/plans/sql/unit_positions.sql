-- Where each unit last said it was.
SELECT source, unit_id, latitude, longitude
FROM history_rows
WHERE located
QUALIFY row_number() OVER (PARTITION BY source, unit_id ORDER BY utc_ts DESC) = 1
