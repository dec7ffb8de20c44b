-- Each collection's newest published outlook, if it is current on 2025-11-04, largest first.
WITH newest AS (
    SELECT *, [round(side::VARCHAR::DECIMAL(38, 20), 6)::DOUBLE
               FOR side IN if(bounded, [west, east, south, north], NULL)] AS sides,
           sides[1] AS w, sides[2] AS e, sides[3] AS s, sides[4] AS n
    FROM published_outlooks
    QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY objectid DESC) = 1
)
SELECT objectid, collection_id AS outlook_path, strftime(forecast_day, '%m/%d/%Y') AS forecast_date_str,
       author_name AS author, display_name AS region_title, creation_time AS create_date_utc,
       CASE WHEN bounded THEN [[[{x: w, y: n}, {x: e, y: n}, {x: e, y: s}, {x: w, y: s}, {x: w, y: n}]]] END AS geom,
       abs(e - w) * abs(n - s) AS area, row_number() OVER (ORDER BY area DESC NULLS LAST, objectid) AS area_rank
FROM newest
WHERE forecast_day >= DATE '2025-11-03'
