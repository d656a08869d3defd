WITH filled AS (
    SELECT DISTINCT scope, time_bucket(INTERVAL 15 MINUTE, record_time) AS slot
    FROM articles
    WHERE scope IS NOT NULL AND record_time IS NOT NULL
),
gaps AS (
    SELECT scope, slot + INTERVAL 15 MINUTE AS gap_start,
           lead(slot) OVER (PARTITION BY scope ORDER BY slot) AS gap_end
    FROM filled
    QUALIFY gap_start < gap_end
)
SELECT scope, gap_start, gap_end, date_diff('minute', gap_start, gap_end) // 15 AS n_slots,
       (SELECT count(DISTINCT (as_of, job_type)) FROM runs
        WHERE as_of >= gap_start AND as_of - INTERVAL 24 HOUR < gap_end) AS n_runs
FROM gaps
