-- What a reader finds in the published document of current outlooks.
SELECT outlook_path, forecast_date_str AS forecast_date, author, region_title,
       strftime(o.create_date_utc, '%Y-%m-%dT%H:%M:%S') AS create_date_utc,
       list_count([outlook_path, forecast_date_str, author, region_title, o.create_date_utc::VARCHAR])::INT
           AS property_count,
       [[p.x, p.y] FOR p IN geom[1][1]] AS ring
FROM outlooks_load o
