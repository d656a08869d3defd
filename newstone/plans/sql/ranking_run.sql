SELECT scope, direction, rank, label, n_articles, avg_tone, top_domain, n_domains, single_source,
       reason
FROM all_ranks JOIN all_rankings USING (as_of, scope, direction) JOIN single_run USING (as_of)
WHERE rank <= 10 AND reason IS NULL
UNION ALL BY NAME
SELECT scope, direction, 0 AS rank, reason
FROM all_rankings JOIN single_run USING (as_of)
WHERE reason IS NOT NULL
