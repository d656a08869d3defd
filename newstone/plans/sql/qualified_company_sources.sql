SELECT as_of, scope, direction, label, n_articles, top_domain, single_source
FROM company_stats
WHERE n_articles >= 2
