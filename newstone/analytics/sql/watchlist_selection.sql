WITH RECURSIVE by_terms AS (
    SELECT DISTINCT row_id FROM matched_articles JOIN market_terms USING (pattern) WHERE usable
),
candidates AS MATERIALIZED (
    SELECT ticker, label, coalesce(list(row_id) FILTER (usable), []) AS found
    FROM entities LEFT JOIN matched_articles USING (pattern)
    WHERE NOT needs_context
    GROUP BY ALL
),
steps(pick, picked, n_gained, covered) AS (
    SELECT 0, []::VARCHAR[], 0::BIGINT, coalesce(list(row_id), []) FROM by_terms
    UNION ALL
    SELECT pick + 1, list_append(picked, ticker), gain, list_distinct(covered || found)
    FROM (
        SELECT *, len(list_distinct(covered || found)) - len(covered) AS gain
        FROM steps, candidates
        WHERE NOT list_contains(picked, ticker)
    )
    QUALIFY row_number() OVER (ORDER BY gain DESC, ticker) = 1
)
SELECT pick, ticker, label, len(found) AS n_rows, n_gained, len(covered) AS n_covered,
       pick <= 15 AS proposed, ticker IN (SELECT ticker FROM watchlist) AS on_watchlist
FROM steps JOIN candidates ON ticker = picked[-1]
