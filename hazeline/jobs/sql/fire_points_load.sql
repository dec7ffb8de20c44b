-- The reported fires with five columns in title case. Letters whose title case isn't their upper case aren't covered.
WITH titled AS (
    SELECT *, list_transform([incident_name, complex_name, fire_cause, fire_type, fire_behavior], lambda text:
        if(text = '', '', array_to_string(
            [upper(run[:1]) || lower(run[2:])
             FOR run IN regexp_extract_all(text, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], ''))) AS titles
    FROM fire_points
)
SELECT * EXCLUDE (titles) REPLACE (
    titles[1] AS incident_name, titles[2] AS complex_name, titles[3] AS fire_cause, titles[4] AS fire_type,
    titles[5] AS fire_behavior,
    if(isfinite(latitude), latitude, NULL) AS latitude, if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(cumulative_acres), cumulative_acres, NULL) AS cumulative_acres,
    if(isfinite(cumulative_ha), cumulative_ha, NULL) AS cumulative_ha)
FROM titled
