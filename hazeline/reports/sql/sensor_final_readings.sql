-- The last word on each sensor and reading time.
SELECT sensor_index, utc_ts, latitude, longitude, raw_pm25, epa_pm25, epa_nowcast,
       min(fetched_at) OVER reading AS first_fetched_at, max(fetched_at) OVER reading AS last_fetched_at,
       count(DISTINCT fetched_at) OVER reading AS snapshots
FROM sensor_rows
WHERE sensor_index IS NOT NULL AND utc_ts IS NOT NULL
WINDOW reading AS (PARTITION BY sensor_index, utc_ts)
QUALIFY row_number() OVER (reading ORDER BY fetched_at DESC, raw_pm25 DESC NULLS LAST, epa_nowcast DESC NULLS LAST,
                           epa_pm25 DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
