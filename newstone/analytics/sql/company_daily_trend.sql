WITH earlier AS (
    SELECT label, scope, run_day, tone, run_day - record_day AS age
    FROM company_hits JOIN days ON record_day <= run_day
    WHERE record_day IN (SELECT run_day FROM days)
)
SELECT label, scope, run_day AS record_day,
       count(*) FILTER (age = 0) AS n_articles, avg(tone) FILTER (age = 0) AS avg_tone,
       count(*) FILTER (age < 7) AS n_7d, avg(tone) FILTER (age < 7) AS tone_7d,
       sum(tone * pow(0.5, age)) / sum(pow(0.5, age)) AS tone_decayed
FROM (SELECT DISTINCT label, scope, run_day FROM entities, scopes, days)
LEFT JOIN earlier USING (label, scope, run_day)
GROUP BY ALL
