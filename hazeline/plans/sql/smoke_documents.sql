-- Each smoke file with its features, none if it has no such member; null if it is broken.
SELECT *, CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.features'), 'ARRAY') = 'ARRAY'
                    THEN body -> '$.features[*]'
               END
          END AS features
FROM smoke_files
