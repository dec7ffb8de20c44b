-- The US EPA's 2024 PM2.5 breakpoints. A band takes the values over `above`, up to and including `up_to`.
SELECT above::DOUBLE AS above, up_to::DOUBLE AS up_to, pm_low::DOUBLE AS pm_low, aqi_low,
       (aqi_high - aqi_low) / (pm_high::DOUBLE - pm_low::DOUBLE) AS slope
FROM (VALUES ('-inf', '0', 0.0, 1.0, 0, 0),
             ('0', '9.0', 0.0, 9.0, 0, 50),
             ('9.0', '35.4', 9.1, 35.4, 51, 100),
             ('35.4', '55.4', 35.5, 55.4, 101, 150),
             ('55.4', '125.4', 55.5, 125.4, 151, 200),
             ('125.4', '225.4', 125.5, 225.4, 201, 300),
             ('225.4', 'inf', 225.5, 325.4, 301, 500)) bands(above, up_to, pm_low, pm_high, aqi_low, aqi_high)
