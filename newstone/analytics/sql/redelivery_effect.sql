WITH pages AS (
    SELECT as_of, scope, direction, label, avg(tone) AS tone
    FROM ranking_hits
    GROUP BY as_of, scope, direction, label, coalesce(nullif(url, ''), gkgrecordid)
),
page_stats AS (
    SELECT as_of, scope, direction, label, count(*) AS n_pages, avg(tone) AS page_tone,
           round(avg(tone), 9) AS compared
    FROM pages
    GROUP BY ALL
),
page_ranks AS (
    SELECT as_of, scope, direction, label,
           row_number() OVER (run ORDER BY abs(compared) DESC, label)::INT AS page_rank
    FROM page_stats
    WHERE n_pages >= 2 AND (compared >= 0) = (direction = 'positive')
    WINDOW run AS (PARTITION BY as_of, scope, direction)
    QUALIFY page_rank <= 10 AND count(*) OVER run >= 3
)
SELECT as_of, scope, direction, label, rank, page_rank, s.n_articles, n_pages, s.avg_tone, page_tone
FROM company_stats s JOIN page_stats USING (as_of, scope, direction, label)
LEFT JOIN top_tens USING (as_of, scope, direction, label)
LEFT JOIN page_ranks USING (as_of, scope, direction, label)
WHERE rank IS NOT NULL OR page_rank IS NOT NULL
