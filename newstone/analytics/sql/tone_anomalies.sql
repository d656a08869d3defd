WITH daily AS (
    SELECT label, record_day, count(*) AS n_articles, avg(tone) AS avg_tone
    FROM company_hits
    GROUP BY ALL
    HAVING count(*) >= 2
),
compared AS (
    SELECT d.*, count(*) AS n_baseline, avg(b.avg_tone) AS baseline_mean,
           stddev_samp(b.avg_tone) AS baseline_sd, count(DISTINCT b.avg_tone) > 1 AS varies
    FROM daily d JOIN daily b ON d.label = b.label AND d.record_day - b.record_day BETWEEN 1 AND 7
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT * EXCLUDE varies,
       CASE WHEN varies THEN (avg_tone - baseline_mean) / baseline_sd END AS z_score,
       coalesce(abs(z_score) >= 2, false) AS anomalous
FROM compared
