WITH dropped AS (
    SELECT row_id, scope, ticker, count(*) OVER (PARTITION BY scope, ticker) AS n_dropped
    FROM keyword_mentions
    WHERE kind = 'company' AND scope IS NOT NULL AND NOT financial
),
counts AS (
    SELECT scope, ticker, coalesce(theme, '(none)') AS theme, count(*) AS n_rows, n_dropped
    FROM dropped LEFT JOIN themes USING (row_id)
    GROUP BY ALL
)
SELECT scope, ticker,
       row_number() OVER (PARTITION BY scope, ticker ORDER BY n_rows DESC, theme)::INT AS rank,
       theme, n_rows, n_dropped
FROM counts
QUALIFY rank <= 10
