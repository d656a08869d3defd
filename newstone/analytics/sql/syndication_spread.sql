WITH carriers AS (
    SELECT title, outlet, scope, count(*) AS n, min(record_time) AS joined, min(tone) AS low,
           max(tone) AS high
    FROM articles SEMI JOIN company_hits USING (row_id)
    WHERE title IS NOT NULL
    GROUP BY ALL
)
SELECT title, sum(n)::BIGINT AS n_rows, count(*) AS n_outlets,
       count(*) FILTER (scope = 'G20') AS n_abroad, min(joined) AS first_time,
       first(outlet ORDER BY joined, outlet) AS first_outlet,
       list(joined ORDER BY joined)[(count(*) + 1) // 2] AS half_time,
       min(low) AS min_tone, max(high) AS max_tone
FROM carriers
GROUP BY title
HAVING count(*) >= 3
