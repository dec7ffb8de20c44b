-- Each fire's size at each time it was mapped.
WITH sizes AS (
    SELECT fire_id, last_modified, max(cumulative_acres) AS acres
    FROM perimeter_rows
    WHERE fire_id IS NOT NULL AND last_modified IS NOT NULL AND cumulative_acres IS NOT NULL
    GROUP BY ALL
)
SELECT fire_id, last_modified, (row_number() OVER in_order)::INT AS step_no, acres,
       acres - lag(acres) OVER in_order AS growth_acres,
       growth_acres / (date_sub('microsecond', lag(last_modified) OVER in_order, last_modified) / 86400e6)
           AS acres_per_day,
       max(acres) OVER in_order AS peak_acres
FROM sizes
WINDOW in_order AS (PARTITION BY fire_id ORDER BY last_modified)
