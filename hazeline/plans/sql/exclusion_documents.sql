-- Each version of an exclusion list with its elements, null if it is broken, and whether it counts.
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' END END AS items,
       (list_name = 'purple_air' AND items IS NOT NULL) OR (list_name = 'qc' AND len(items) > 0) AS accepted
FROM exclusion_files
