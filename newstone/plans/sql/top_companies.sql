SELECT as_of, scope, direction, label, n_articles, avg_tone, rank FROM top_tens
