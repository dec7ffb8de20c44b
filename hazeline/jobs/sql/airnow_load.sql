-- The readings of all snapshots of the agency monitors.
SELECT * EXCLUDE (feed) FROM monitor_rows WHERE feed = 'airnow'
