-- The published versions of the outlooks, with their date; null unless it is a real one.
SELECT *, CASE WHEN regexp_full_match(forecast_date, '\d{8}') THEN try_strptime(forecast_date, '%Y%m%d')::DATE
          END AS forecast_day,
       coalesce(isfinite(north + south + east + west), false) AS bounded
FROM outlook_forecasts
WHERE publication_time IS NOT NULL
