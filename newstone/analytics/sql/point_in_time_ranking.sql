WITH stats AS (
    SELECT as_of, scope, direction, label, count(*) AS n_articles, avg(tone) AS avg_tone
    FROM state_hits JOIN windows USING (row_id) JOIN ranking_runs USING (as_of, scope)
    WHERE since <= as_of AND as_of < until
    GROUP BY ALL
)
SELECT as_of, scope, direction,
       row_number() OVER (run ORDER BY abs(avg_tone) DESC, label)::INT AS rank,
       label, n_articles, avg_tone
FROM stats
WHERE n_articles >= 2 AND (avg_tone >= 0) = (direction = 'positive')
WINDOW run AS (PARTITION BY as_of, scope, direction)
QUALIFY rank <= 10 AND count(*) OVER run >= 3
