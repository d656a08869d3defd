SELECT record_day, scope, label, count(*) AS n_articles, avg(tone) AS avg_tone,
       min(tone) AS min_tone, max(tone) AS max_tone, count(DISTINCT loaded_at::DATE) AS n_loads,
       max(loaded_at::DATE) AS last_load
FROM company_hits
GROUP BY ALL
