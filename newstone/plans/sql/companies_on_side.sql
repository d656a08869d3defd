SELECT as_of, scope, direction, label, n_articles, avg_tone FROM company_stats WHERE on_side
