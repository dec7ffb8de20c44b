-- Each sensor's newest reading, and how stale it is at the last snapshot.
SELECT sensor_index, utc_ts, fetched_at, raw_pm25, epa_nowcast AS nowcast, aqi,
       date_sub('minute', utc_ts, clock) AS latency_mins,
       CASE WHEN latency_mins <= 160 THEN 0 WHEN latency_mins <= 250 THEN 1 ELSE 2 END AS status
FROM (SELECT *, max(fetched_at) OVER () AS clock FROM sensor_rows)
WHERE sensor_index IS NOT NULL AND utc_ts <= fetched_at
QUALIFY row_number() OVER (PARTITION BY sensor_index
    ORDER BY utc_ts DESC, fetched_at DESC, epa_nowcast DESC NULLS LAST, raw_pm25 DESC NULLS LAST) = 1
