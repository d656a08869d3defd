SELECT as_of, scope, direction, rank, label, n_articles, avg_tone, top_domain, n_domains,
       single_source
FROM top_tens
