-- The sets of plumes that chains of touching plumes of one class in consecutive files join.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, file_id, pos) AS node,
           dense_rank() OVER (PARTITION BY sector_id ORDER BY fetched_at, file_id) AS step
    FROM smoke_plume_records
), edges AS (
    SELECT e.*, node, step FROM plume_edges e JOIN numbered USING (file_id, pos)
), sides AS (
    SELECT e.node, p, q, f.node AS other, f.polygon_no, f.a, f.b,
           sign((f.b.x - f.a.x) * (p.y - f.a.y) - (f.b.y - f.a.y) * (p.x - f.a.x)) AS side_p,
           sign((f.b.x - f.a.x) * (q.y - f.a.y) - (f.b.y - f.a.y) * (q.x - f.a.x)) AS side_q,
           sign((q.x - p.x) * (f.a.y - p.y) - (q.y - p.y) * (f.a.x - p.x)) AS side_a,
           sign((q.x - p.x) * (f.b.y - p.y) - (q.y - p.y) * (f.b.x - p.x)) AS side_b
    FROM (SELECT DISTINCT node, sector_id, density_class, fetched_at, a AS p, b AS q,
                 unnest([step - 1, step + 1]) AS step
          FROM edges) e
    JOIN edges f USING (sector_id, density_class, step)
    WHERE abs(date_sub('microsecond', e.fetched_at, f.fetched_at)) <= 18 * 3600e6
), links AS (
    SELECT DISTINCT node, other
    FROM sides
    GROUP BY node, p, q, other, polygon_no
    HAVING bool_or(side_p * side_q < 0 AND side_a * side_b < 0)
        OR bool_or(side_p = 0 AND (p.x - a.x) * (p.x - b.x) <= 0 AND (p.y - a.y) * (p.y - b.y) <= 0)
        OR count(*) FILTER ((a.y > p.y) <> (b.y > p.y) AND side_p * (b.y - a.y) > 0) % 2 = 1
), reached AS (
    SELECT node, node AS origin FROM numbered
    UNION
    SELECT other, origin FROM reached JOIN (SELECT * FROM links UNION SELECT other, node FROM links) USING (node)
)
SELECT file_id, pos, arg_min(file_id, node) OVER one AS track_file_id, arg_min(pos, node) OVER one AS track_pos,
       count(*) OVER one AS track_plumes, min(fetched_at) OVER one AS track_start, max(fetched_at) OVER one AS track_end
FROM numbered JOIN (SELECT node, min(origin) AS track FROM reached GROUP BY node) USING (node)
WINDOW one AS (PARTITION BY track)
