WITH seen AS (
    SELECT as_of, h.scope, label, tone,
           partition_date IN (as_of::DATE, as_of::DATE - 1) AS rerun,
           rerun AND loaded_at <= as_of AS published
    FROM keyword_hits h JOIN gauge_runs r
      ON h.scope = r.scope AND record_time BETWEEN as_of - INTERVAL 24 HOUR AND as_of
),
labels AS (
    SELECT as_of, scope,
           count(*) FILTER (published) AS n1, avg(tone) FILTER (published) AS mean1,
           count(*) FILTER (rerun) AS n2, avg(tone) FILTER (rerun) AS mean2,
           count(*) AS n3, avg(tone) AS mean3
    FROM seen
    GROUP BY as_of, scope, label
)
SELECT as_of, scope, coalesce(sum(n1), 0)::BIGINT AS n_published,
       coalesce(sum(n2), 0)::BIGINT AS n_rerun, coalesce(sum(n3), 0)::BIGINT AS n_complete,
       avg(mean1) FILTER (n1 >= 3) AS gauge_published, avg(mean2) FILTER (n2 >= 3) AS gauge_rerun,
       avg(mean3) FILTER (n3 >= 3) AS gauge_complete
FROM gauge_runs LEFT JOIN labels USING (as_of, scope)
GROUP BY ALL
