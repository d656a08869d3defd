WITH settings AS (
    SELECT *, as_of - to_hours(window_hours) AS opens
    FROM gauge_runs, unnest([6, 24, 72]) AS a(window_hours), unnest([5, 10, 15]) AS b(tone_limit)
),
labels AS (
    SELECT as_of, s.scope, window_hours, tone_limit, count(*) AS n, avg(tone) AS mean
    FROM settings s JOIN keyword_mentions m
      ON s.scope = m.scope AND financial AND abs(tone) <= tone_limit
     AND record_time BETWEEN opens AND as_of AND partition_date BETWEEN opens::DATE AND as_of::DATE
    GROUP BY as_of, s.scope, window_hours, tone_limit, label
)
SELECT as_of, scope, window_hours, tone_limit, min_articles,
       avg(mean) FILTER (n >= min_articles) AS gauge, coalesce(sum(n), 0)::BIGINT AS n_articles,
       count(*) FILTER (n >= min_articles) AS n_keywords
FROM settings LEFT JOIN labels USING (as_of, scope, window_hours, tone_limit),
     unnest([1, 3, 10]) AS c(min_articles)
GROUP BY as_of, scope, window_hours, tone_limit, min_articles
