WITH stories AS (
    SELECT as_of, scope, direction, label, title, avg(tone) AS title_tone, count(*) AS n_articles,
           min(url) AS url
    FROM ranking_hits
    WHERE title IS NOT NULL
    GROUP BY ALL
)
SELECT as_of, scope, direction, rank,
       row_number() OVER (
           PARTITION BY as_of, scope, direction, label
           ORDER BY if(direction = 'positive', -title_tone, title_tone), title
       )::INT AS pick,
       label, title, title_tone, stories.n_articles, url
FROM stories JOIN top_tens USING (as_of, scope, direction, label)
QUALIFY pick <= 3
