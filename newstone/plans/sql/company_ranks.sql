SELECT as_of, scope, direction, label, n_articles, avg_tone, rank
FROM all_ranks JOIN ranking_runs USING (as_of, scope, direction)
