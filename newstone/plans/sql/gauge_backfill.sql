SELECT as_of, scope, gauge, band, dial, n_articles, n_keywords, n_keywords_total, low_volume
FROM gauges
