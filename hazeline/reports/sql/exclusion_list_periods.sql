-- The runs of consecutive versions that list each unit.
WITH versions AS (
    SELECT file_id, row_number() OVER in_order AS version_no, lead(fetched_at) OVER in_order AS next_fetched_at
    FROM exclusion_documents
    WHERE accepted
    WINDOW in_order AS (PARTITION BY list_name, sector_id ORDER BY fetched_at, file_id)
), listed AS (
    SELECT *, version_no - row_number() OVER (PARTITION BY list_name, sector_id, unit_id ORDER BY version_no) AS run
    FROM (SELECT DISTINCT list_name, sector_id, unit_id, file_id, fetched_at FROM exclusion_lists_load)
    JOIN versions USING (file_id)
    WHERE unit_id IS NOT NULL
)
SELECT list_name, sector_id, unit_id, first(file_id ORDER BY version_no) AS first_file_id,
       min(fetched_at) AS listed_from, last(next_fetched_at ORDER BY version_no) AS listed_until, count(*) AS versions
FROM listed
GROUP BY list_name, sector_id, unit_id, run
