SELECT as_of, scope, label, tone_avg, n_articles FROM keyword_tones
