WITH hourly AS (
    SELECT scope, record_hour, avg(tone) AS tone
    FROM articles SEMI JOIN keyword_hits USING (row_id)
    GROUP BY ALL
),
pairs AS (
    SELECT date_diff('hour', h.record_hour, a.record_hour) AS lag_hours, h.tone AS x, a.tone AS y
    FROM hourly h, hourly a
    WHERE h.scope = 'TR' AND a.scope = 'G20'
)
SELECT lag_hours::INT AS lag_hours, count(x) AS n_pairs,
       CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN corr(x, y) END AS correlation
FROM generate_series(-12, 12) AS lags(lag_hours) LEFT JOIN pairs USING (lag_hours)
GROUP BY ALL
