WITH labels AS (
    SELECT as_of, scope, label, count(*) AS n, avg(tone) AS mean
    FROM gauge_hits
    WHERE loaded_at <= as_of
    GROUP BY ALL
)
SELECT as_of, scope, round_even(round(100 * avg(mean) FILTER (n >= 3), 9), 0) / 100 + 0 AS gauge,
       coalesce(sum(n), 0)::BIGINT AS n_articles, count(*) FILTER (n >= 3) AS n_keywords,
       count(label) AS n_keywords_total
FROM gauge_runs LEFT JOIN labels USING (as_of, scope)
GROUP BY ALL
