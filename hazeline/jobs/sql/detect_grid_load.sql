-- The three columns of the upstream grid that the map shows.
SELECT lsd, last_72hr, geom FROM detect_grid
