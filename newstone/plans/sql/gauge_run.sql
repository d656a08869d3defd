SELECT scope, gauge, band, n_articles, n_keywords, n_keywords_total
FROM all_gauges JOIN single_run USING (as_of)
