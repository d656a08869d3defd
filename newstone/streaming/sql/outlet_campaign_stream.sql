WITH gaps AS (
    SELECT *, record_time - INTERVAL 3 HOUR
                  > lag(record_time) OVER (PARTITION BY outlet, label ORDER BY record_time) AS opens
    FROM punctual_hits
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY outlet, label ORDER BY record_time) AS series
    FROM gaps
)
SELECT outlet, label, min(record_time) AS first_time, max(record_time) AS last_time,
       count(*) AS n_articles, avg(tone) AS avg_tone
FROM numbered
GROUP BY outlet, label, series
HAVING count(*) >= 2
