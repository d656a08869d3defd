WITH shares AS (
    SELECT as_of, scope, label, tone_avg / count(*) OVER (PARTITION BY as_of, scope) AS part
    FROM keyword_tones
    WHERE n_articles >= 3
),
steps AS (
    SELECT as_of, scope, lag(as_of) OVER (PARTITION BY scope ORDER BY as_of) AS earlier
    FROM gauge_runs
    QUALIFY earlier IS NOT NULL
),
present AS (SELECT as_of, scope, label, part AS now FROM steps JOIN shares USING (as_of, scope)),
past AS (
    SELECT s.as_of, s.scope, label, part AS was
    FROM steps s JOIN shares p ON p.as_of = s.earlier AND p.scope = s.scope
)
SELECT as_of, scope, label,
       CASE WHEN was IS NULL THEN 'entered' WHEN now IS NULL THEN 'left' ELSE 'stayed' END AS status,
       coalesce(now, 0) AS contribution, coalesce(was, 0) AS previous_contribution,
       contribution - previous_contribution AS delta
FROM present FULL JOIN past USING (as_of, scope, label)
