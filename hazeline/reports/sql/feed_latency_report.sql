-- How fresh each feed's readings were, per hour of fetching.
SELECT feed, date_trunc('hour', fetched_at) AS fetch_hour, count(*) AS readings, count(DISTINCT unit_id) AS units,
       count(*) FILTER (status = 0) AS fresh, count(*) FILTER (status = 1) AS late,
       count(*) FILTER (status = 2) AS stale, count(*) FILTER (latency_mins < 0) AS future,
       list_sort(list(latency_mins))[(count(*) + 1) // 2] AS median_latency,
       list_sort(list(latency_mins))[(95 * count(*) + 99) // 100] AS p95_latency, max(latency_mins) AS max_latency
FROM (SELECT feed, fetched_at, unit_id, latency_mins, status FROM monitor_rows
      WHERE feed IN ('airnow', 'clarity', 'airsis', 'wrcc')
      UNION ALL
      SELECT 'purple_air', fetched_at, unit_id::VARCHAR, latency_mins, status FROM purple_air_load)
GROUP BY feed, fetch_hour
