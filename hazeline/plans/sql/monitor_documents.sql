-- Each monitor file with its features; null if it is broken.
SELECT *, CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body, '$.features') = 'ARRAY' THEN body -> '$.features[*]' END
          END AS features
FROM monitor_files
