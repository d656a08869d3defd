WITH sources AS (SELECT as_of, scope, outlet, count(*) AS n_articles FROM gauge_hits GROUP BY ALL),
whole AS (
    SELECT as_of, scope, avg(tone_avg) AS gauge FROM keyword_tones WHERE n_articles >= 3 GROUP BY ALL
),
remaining AS (
    SELECT as_of, scope, s.outlet, label, avg(tone) AS mean
    FROM sources s JOIN gauge_hits h USING (as_of, scope)
    WHERE h.outlet <> s.outlet
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT as_of, scope, outlet, n_articles, gauge, avg(mean) AS gauge_without,
       count(label) AS n_keywords_without
FROM sources LEFT JOIN whole USING (as_of, scope) LEFT JOIN remaining USING (as_of, scope, outlet)
GROUP BY ALL
