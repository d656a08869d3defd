WITH hourly AS (
    SELECT label, record_hour, count(*) AS n, sum(tone) AS tone_sum FROM company_hits GROUP BY ALL
),
hot AS (
    FROM hourly
    QUALIFY n >= 3 AND n * sum(n) OVER ()
        >= 3 * sum(n) OVER (PARTITION BY label) * sum(n) OVER (PARTITION BY record_hour)
),
numbered AS (
    SELECT *, record_hour - to_hours(row_number() OVER (PARTITION BY label ORDER BY record_hour))
                  AS burst
    FROM hot
)
SELECT label, min(record_hour) AS burst_start, max(record_hour) + INTERVAL 1 HOUR AS burst_end,
       first(record_hour ORDER BY n DESC, record_hour) AS peak_hour, sum(n)::BIGINT AS n_articles,
       sum(tone_sum) / sum(n) AS avg_tone
FROM numbered
GROUP BY label, burst
