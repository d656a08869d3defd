SELECT as_of, scope, n_articles, low_volume FROM gauges
