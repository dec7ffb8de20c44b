-- The readings of each feed's and sector's last accepted file.
SELECT feed, sector_id, file_id, pos, fetched_at, unit_id, latitude, longitude, utc_ts, raw_pm25, nowcast,
       site_name, aqi, latency_mins, status
FROM monitor_rows
WHERE file_id IN (
    SELECT last(file_id ORDER BY fetched_at, file_id)
    FROM monitor_documents
    WHERE (feed IN ('airnow', 'clarity') AND len(features) > 0) OR (feed IN ('airsis', 'wrcc') AND len(features) >= 0)
    GROUP BY feed, sector_id)
