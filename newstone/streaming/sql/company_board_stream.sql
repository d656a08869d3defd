WITH dated AS (
    SELECT *, record_time >= max(record_time) OVER (PARTITION BY scope, label) - INTERVAL 24 HOUR
                  AS recent
    FROM company_hits
)
SELECT scope, label, count(*) AS n_articles, avg(tone) AS avg_tone, max(record_time) AS last_time,
       count(*) FILTER (recent) AS n_recent, avg(tone) FILTER (recent) AS recent_tone
FROM dated
GROUP BY ALL
