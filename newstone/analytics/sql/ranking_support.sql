WITH overall AS (SELECT as_of, scope, direction, avg(tone) AS mood FROM ranking_hits GROUP BY ALL),
steady AS (
    SELECT as_of, scope, direction, label, (sum(tone) + 5 * mood) / (count(*) + 5) AS steady_tone,
           row_number() OVER (
               PARTITION BY as_of, scope, direction
               ORDER BY if(direction = 'positive', -steady_tone, steady_tone), label
           )::INT AS steady_rank
    FROM ranking_hits JOIN overall USING (as_of, scope, direction)
    GROUP BY as_of, scope, direction, label, mood
    HAVING count(*) >= 2
)
SELECT as_of, scope, direction, rank, label, n_articles, avg_tone, steady_tone, steady_rank
FROM top_tens JOIN steady USING (as_of, scope, direction, label)
