WITH labels AS (
    SELECT as_of, scope, count(*) AS n, count(*) FILTER (abs(tone) > 15) AS n_beyond,
           avg(greatest(-15, least(15, tone))) AS capped,
           avg(tone) FILTER (abs(tone) <= 15) AS dropped
    FROM keyword_mentions JOIN windows USING (row_id)
    WHERE financial AND tone IS NOT NULL
    GROUP BY as_of, scope, label
)
SELECT as_of, scope, avg(capped) FILTER (n >= 3) AS gauge_capped,
       avg(dropped) FILTER (n - n_beyond >= 3) AS gauge_dropped,
       coalesce(sum(n), 0)::BIGINT AS n_articles, coalesce(sum(n_beyond), 0)::BIGINT AS n_capped
FROM gauge_runs LEFT JOIN labels USING (as_of, scope)
GROUP BY ALL
