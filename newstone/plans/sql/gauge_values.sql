SELECT as_of, scope, gauge, n_articles, n_keywords, n_keywords_total FROM gauges
