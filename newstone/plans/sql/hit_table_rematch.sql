WITH last_arrival AS (SELECT coalesce(max(loaded_at), 'epoch') AS instant FROM articles),
edited AS (FROM company_states JOIN last_arrival ON since <= instant AND instant < until),
changes AS (
    SELECT ticker,
           CASE WHEN a.label IS NULL THEN 'added' WHEN b.label IS NULL THEN 'removed'
                WHEN (a.pattern, a.needs_context) <> (b.pattern, b.needs_context) THEN 'rule'
                WHEN a.label <> b.label THEN 'label' END AS change_kind
    FROM entities a FULL JOIN edited b USING (ticker)
    WHERE change_kind IS NOT NULL
),
compared AS (
    SELECT ticker, a.tone AS earlier, b.tone AS later
    FROM company_hits a
    FULL JOIN (FROM state_hits SEMI JOIN edited USING (ticker, since)) b USING (ticker, row_id)
)
SELECT ticker, change_kind, count(earlier + later) AS n_kept,
       count(later) FILTER (earlier IS NULL) AS n_gained,
       count(earlier) FILTER (later IS NULL) AS n_lost,
       avg(earlier) AS old_tone, avg(later) AS new_tone
FROM changes LEFT JOIN compared USING (ticker)
GROUP BY ALL
