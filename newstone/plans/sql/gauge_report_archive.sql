WITH summaries AS (
    SELECT as_of, scope, struct_pack(scope, gauge, n_articles, n_keywords, n_keywords_total) AS summary
    FROM gauges
),
listed AS (
    SELECT as_of, list(struct_pack(label, scope, tone_avg, n_articles) ORDER BY scope, label) AS items
    FROM keyword_tones
    GROUP BY as_of
)
SELECT as_of, 24 AS window_hours, 30 AS min_articles_total, 3 AS min_articles_per_keyword,
       15 AS tone_winsorize, home.summary AS turkey, abroad.summary AS g20,
       coalesce(items, []) AS per_keyword
FROM summaries home JOIN summaries abroad USING (as_of) LEFT JOIN listed USING (as_of)
WHERE home.scope = 'TR' AND abroad.scope = 'G20'
