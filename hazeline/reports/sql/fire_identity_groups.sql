-- The sets of fires that chains of shared inter-agency ids join.
WITH RECURSIVE holders AS (
    SELECT DISTINCT fire_id,
           nullif(translate(trim(irwin_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS id
    FROM fire_perimeters
    WHERE fire_id IS NOT NULL
), reached AS (
    SELECT fire_id, fire_id AS origin FROM holders
    UNION
    SELECT b.fire_id, origin FROM reached JOIN holders a USING (fire_id) JOIN holders b USING (id)
)
SELECT fire_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       max(max(cumulative_acres)) OVER (PARTITION BY group_id) AS group_acres
FROM reached JOIN perimeter_rows USING (fire_id)
GROUP BY fire_id
