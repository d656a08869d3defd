WITH RECURSIVE places AS (SELECT as_of, scope, direction, label, rank FROM top_tens),
earlier AS (
    SELECT as_of + INTERVAL 24 HOUR AS as_of, scope, direction, label, rank AS previous_rank
    FROM places
),
stays AS (
    SELECT as_of, scope, direction, label, 1 AS days_in FROM places
    UNION ALL
    SELECT p.as_of, scope, direction, label, days_in + 1
    FROM stays s JOIN places p USING (scope, direction, label)
    WHERE p.as_of = s.as_of + INTERVAL 24 HOUR
)
SELECT as_of, scope, direction, label, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'out'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement,
       coalesce(max(days_in), 0) AS streak
FROM (FROM places FULL JOIN earlier USING (as_of, scope, direction, label))
JOIN ranking_runs USING (as_of, scope, direction)
LEFT JOIN stays USING (as_of, scope, direction, label)
GROUP BY ALL
