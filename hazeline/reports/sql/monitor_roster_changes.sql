-- The monitors that each unbroken file adds or removes.
WITH rosters AS (
    SELECT feed, sector_id, file_id, fetched_at,
           list_distinct([feature ->> '$.properties.monitorID' FOR feature IN features]) AS roster
    FROM monitor_documents
    WHERE features IS NOT NULL
), compared AS (
    SELECT *, lag(file_id) OVER in_order AS previous_file_id, lag(roster) OVER in_order AS previous_roster
    FROM rosters
    WINDOW in_order AS (PARTITION BY feed, sector_id ORDER BY fetched_at, file_id)
)
SELECT feed, sector_id, file_id, previous_file_id, fetched_at, unit_id,
       if(unit_id IN roster, 'added', 'removed') AS change_type
FROM (SELECT *, unnest(list_distinct(roster || previous_roster)) AS unit_id FROM compared)
WHERE (unit_id IN roster) <> (unit_id IN previous_roster)
