-- The readings of all snapshots of the Clarity sensors.
SELECT * EXCLUDE (feed, deployment_type, device_type, instrument, aqsid, full_aqsid)
FROM monitor_rows
WHERE feed = 'clarity'
