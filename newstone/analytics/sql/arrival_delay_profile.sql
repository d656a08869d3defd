WITH waits AS (SELECT unnest([0, 15, 30, 60, 180, 1440]) AS wait_minutes),
labels AS (
    SELECT as_of, scope, wait_minutes, count(*) AS n_final, avg(tone) AS mean_final,
           count(*) FILTER (arrived) AS n_arrived, avg(tone) FILTER (arrived) AS mean_arrived
    FROM (SELECT *, loaded_at <= as_of + to_minutes(wait_minutes) AS arrived FROM gauge_hits, waits)
    GROUP BY as_of, scope, wait_minutes, label
),
errors AS (
    SELECT as_of, scope, wait_minutes, sum(n_final) AS n_all, sum(n_arrived) AS n_in,
           abs(avg(mean_arrived) FILTER (n_arrived >= 3) - avg(mean_final) FILTER (n_final >= 3))
               AS distance
    FROM (FROM gauge_runs, waits) LEFT JOIN labels USING (as_of, scope, wait_minutes)
    GROUP BY ALL
)
SELECT scope, wait_minutes, sum(n_in) / sum(n_all) AS arrived_share, avg(distance) AS mean_error,
       max(distance) AS max_error
FROM errors
GROUP BY ALL
