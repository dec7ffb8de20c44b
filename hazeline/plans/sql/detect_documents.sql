-- Each detection file with the features of its first complete document; null if it is broken.
WITH cut AS (
    SELECT *, string_split(body, '}') AS pieces,
           CASE WHEN json_valid(body) THEN body
                ELSE list_filter([array_to_string(pieces[:n], '}') || '}' FOR n IN range(1, len(pieces))],
                                 lambda prefix: json_valid(prefix))[1]
           END AS document
    FROM detect_files
)
SELECT * EXCLUDE (pieces),
       CASE WHEN json_type(document, '$.features') = 'ARRAY' THEN document -> '$.features[*]' END AS features
FROM cut
