-- The fires that a larger one of the same name hides.
WITH fires AS (
    SELECT fire_id, max(incident_name) AS incident_name, max(cumulative_acres) AS cumulative_acres
    FROM perimeter_rows
    WHERE fire_id IS NOT NULL
    GROUP BY fire_id
)
SELECT *, first_value(fire_id) OVER by_size AS kept_fire_id, first_value(cumulative_acres) OVER by_size AS kept_acres
FROM fires
WINDOW by_size AS (PARTITION BY incident_name ORDER BY cumulative_acres DESC NULLS LAST, fire_id)
QUALIFY fire_id <> kept_fire_id
