WITH last_lines AS (
    FROM records
    WHERE line_id IS NOT NULL AND record_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gkgrecordid ORDER BY loaded_at DESC, line_id DESC) = 1
),
winners AS (
    FROM last_lines line
    WHERE NOT EXISTS (FROM articles WHERE gkgrecordid = line.gkgrecordid AND loaded_at > line.loaded_at)
),
sides AS (
    SELECT 'old' AS side, row_id, partition_date AS filed FROM articles
    UNION ALL SELECT 'new', row_id, partition_date FROM articles ANTI JOIN winners USING (gkgrecordid)
    UNION ALL SELECT 'new', row_id, record_day FROM winners
),
record_hits AS (
    SELECT true AS of_gauge, row_id, label, scope, record_time, tone
    FROM matched_records JOIN keywords USING (pattern) WHERE usable
    UNION ALL
    SELECT false, row_id, label, scope, record_time, tone FROM record_mentions WHERE usable AND confirmed
),
means AS (
    SELECT side, as_of, job_type, scope, direction, label, count(*) AS n, avg(tone) AS mean
    FROM record_hits JOIN sides USING (row_id) JOIN runs USING (scope)
    WHERE of_gauge = (job_type = 'gauge') AND record_time BETWEEN as_of - INTERVAL 24 HOUR AND as_of
      AND filed BETWEEN as_of::DATE - 1 AND as_of::DATE
    GROUP BY ALL
),
results AS (
    SELECT side, as_of, job_type, scope AS item, NULL::INT AS rank,
           coalesce(sum(n), 0)::BIGINT AS articles, avg(mean) FILTER (n >= 3) AS tone
    FROM (SELECT *, unnest(['old', 'new']) AS side FROM runs WHERE job_type = 'gauge')
    LEFT JOIN means USING (side, as_of, job_type, scope)
    GROUP BY side, as_of, job_type, scope
    UNION ALL
    SELECT side, as_of, job_type, label,
           row_number() OVER (PARTITION BY side, as_of, job_type ORDER BY abs(mean) DESC, label)::INT
               AS place,
           n, mean
    FROM means
    WHERE n >= 2 AND (mean >= 0) = (direction = 'positive')
    QUALIFY place <= 10 AND count(*) OVER (PARTITION BY side, as_of, job_type) >= 3
)
SELECT as_of, job_type, item, a.rank AS old_rank, b.rank AS new_rank, a.articles AS old_articles,
       b.articles AS new_articles, a.tone AS old_tone, b.tone AS new_tone
FROM (FROM results WHERE side = 'old') a
FULL JOIN (FROM results WHERE side = 'new') b USING (as_of, job_type, item)
