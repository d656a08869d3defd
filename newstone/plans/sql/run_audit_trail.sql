WITH keyword_lists AS (
    SELECT row_id, list(label ORDER BY label) AS labels FROM keyword_mentions GROUP BY row_id
),
company_lists AS (
    SELECT row_id, list(ticker ORDER BY ticker) FILTER (confirmed) AS sure,
           list(ticker ORDER BY ticker) FILTER (NOT confirmed) AS unsure
    FROM company_mentions
    GROUP BY row_id
)
SELECT gkgrecordid, record_time, outlet, scope, url, title, tone,
       CASE WHEN tone IS NULL THEN 'no_tone' WHEN abs(tone) > 15 THEN 'extreme_tone'
            WHEN NOT financial THEN 'not_financial' WHEN scope IS NULL THEN 'no_scope'
            WHEN labels IS NULL AND sure IS NULL THEN 'no_hit' ELSE 'counted' END AS status,
       coalesce(labels, []) AS keywords, coalesce(sure, []) AS companies,
       coalesce(unsure, []) AS unconfirmed
FROM articles JOIN windows USING (row_id) JOIN single_run USING (as_of)
LEFT JOIN keyword_lists USING (row_id) LEFT JOIN company_lists USING (row_id)
