WITH listed AS (
    SELECT *, struct_pack(label, n_articles, avg_tone, top_domain, n_domains) AS company
    FROM company_stats
)
SELECT as_of, scope, direction, 24 AS window_hours, 2 AS min_articles, 15 AS tone_winsorize,
       count(*) FILTER (on_side) AS total_companies_qualified,
       sum(n_articles)::BIGINT AS total_articles,
       (list(company ORDER BY sort_tone, label) FILTER (on_side))[:10] AS top_n,
       list(company ORDER BY sort_tone, label) AS all_companies
FROM listed
GROUP BY as_of, scope, direction
HAVING total_companies_qualified >= 3
