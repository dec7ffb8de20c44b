-- The entries of all accepted versions of both exclusion lists.
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY list_name, sector_id ORDER BY fetched_at DESC, file_id DESC) = 1
                  AS is_current
    FROM exclusion_documents
    WHERE accepted
), listed AS (
    SELECT *, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS pos FROM versions
)
SELECT file_id, pos, list_name, sector_id, fetched_at,
       if(list_name = 'qc', item ->> '$.unit_id', item ->> '$') AS unit_id,
       if(list_name = 'qc', item ->> '$.unit_type', NULL) AS unit_type, is_current
FROM listed
