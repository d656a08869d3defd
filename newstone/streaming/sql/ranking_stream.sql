WITH stats AS (
    SELECT as_of, scope, direction, label, count(*) AS n_articles, avg(tone) AS avg_tone,
           count(DISTINCT domain) AS n_domains, (avg(tone) >= 0) = (direction = 'positive') AS on_side
    FROM ranking_hits
    WHERE loaded_at <= as_of
    GROUP BY as_of, scope, direction, label
    HAVING count(*) >= 2
)
SELECT as_of, scope, direction,
       row_number() OVER (run ORDER BY abs(avg_tone) DESC, label)::INT AS rank,
       label, n_articles, avg_tone, n_domains
FROM stats
WHERE on_side
WINDOW run AS (PARTITION BY as_of, scope, direction)
QUALIFY rank <= 10 AND count(*) OVER run >= 3
UNION ALL BY NAME
SELECT as_of, scope, direction, 0 AS rank,
       if(count(label) < 3,
          format('Only {} companies qualified', count(label)),
          format('Only {} companies with {} tone', count(*) FILTER (on_side), direction)) AS reason
FROM ranking_runs LEFT JOIN stats USING (as_of, scope, direction)
GROUP BY as_of, scope, direction
HAVING count(*) FILTER (on_side) < 3
