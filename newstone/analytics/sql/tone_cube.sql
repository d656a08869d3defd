SELECT grouping(day, h.scope, h.label)::INT AS grain, coalesce(day, 'ALL') AS record_day,
       coalesce(h.scope, 'ALL') AS scope, coalesce(h.label, 'ALL') AS label,
       count(*) AS n_articles, count(*) FILTER (tone < 0) AS n_negative,
       count(DISTINCT gkgrecordid) AS n_records, count(DISTINCT domain) AS n_domains,
       avg(tone) AS avg_tone, median(tone) AS median_tone
FROM (SELECT *, strftime(record_day, '%Y-%m-%d') AS day FROM company_hits) h
GROUP BY CUBE (day, h.scope, h.label)
HAVING count(*) > 0
