WITH stories AS (
    SELECT as_of, scope, label, count(*) AS n_hits, avg(tone) AS tone
    FROM gauge_hits
    GROUP BY as_of, scope, label, coalesce('title ' || title, 'id ' || gkgrecordid)
),
labels AS (
    SELECT as_of, scope, sum(n_hits) AS n_hits, count(*) AS n, avg(tone) AS mean
    FROM stories
    GROUP BY as_of, scope, label
)
SELECT as_of, scope, avg(mean) FILTER (n >= 3) AS gauge,
       coalesce(sum(n_hits), 0)::BIGINT AS n_articles, coalesce(sum(n), 0)::BIGINT AS n_stories,
       count(*) FILTER (n >= 3) AS n_keywords
FROM gauge_runs LEFT JOIN labels USING (as_of, scope)
GROUP BY ALL
