WITH home AS (
    SELECT DISTINCT title, record_time AS home_time
    FROM punctual_hits
    WHERE scope = 'TR' AND title IS NOT NULL
)
SELECT home.title, home_time, count(DISTINCT outlet) AS n_outlets, min(record_time) AS first_pickup,
       first(outlet ORDER BY record_time, outlet) AS first_outlet
FROM home LEFT JOIN punctual_hits abroad
  ON abroad.title = home.title AND scope = 'G20'
 AND record_time BETWEEN home_time AND home_time + INTERVAL 6 HOUR
GROUP BY ALL
