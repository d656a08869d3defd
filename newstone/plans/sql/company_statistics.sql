SELECT as_of, scope, direction, label, n_articles, avg_tone, top_domain, n_domains, single_source
FROM company_stats
