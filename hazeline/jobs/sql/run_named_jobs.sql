-- The rows that each of the twelve jobs leaves.
SELECT job, 'ok' AS outcome, row_count::BIGINT AS row_count
FROM (SELECT 'airnow_load', count(*) FROM airnow_load
      UNION ALL SELECT 'clarity_load', count(*) FROM clarity_load
      UNION ALL SELECT 'mobile_monitors_load', count(*) FROM mobile_monitors_load
      UNION ALL SELECT 'purple_air_load', count(*) FROM purple_air_load
      UNION ALL SELECT 'fire_points_load', count(*) FROM fire_points_load
      UNION ALL SELECT 'fire_perimeters_load', count(*) FROM shown_fires
      UNION ALL SELECT 'fire_detects_load', count(*) FROM fire_detects_load
      UNION ALL SELECT 'detect_grid_load', count(*) FROM detect_grid_load
      UNION ALL SELECT 'smoke_plumes_load', count(*) FROM smoke_plumes_load
      UNION ALL SELECT 'outlooks_load', count(*) FROM outlooks_load
      UNION ALL SELECT 'exclusion_lists_load', count(*) FROM exclusion_lists_load
      UNION ALL SELECT 'history_sync_all', sum(final_rows) FROM history_sync_all) counts(job, row_count)
