WITH marked AS (
    SELECT *, lag((until, label, pattern, needs_context)) OVER (PARTITION BY ticker ORDER BY since)
                  IS DISTINCT FROM (since, label, pattern, needs_context) AS opens
    FROM company_states
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY ticker ORDER BY since)::INT AS version FROM marked
)
SELECT ticker, version, nullif(min(since), '-infinity') AS valid_from,
       nullif(max(until), 'infinity') AS valid_to, label, pattern, needs_context
FROM numbered
GROUP BY ALL
