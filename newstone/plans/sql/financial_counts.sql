WITH found AS (FROM articles JOIN days_read USING (partition_date) WHERE financial)
SELECT run_day, scope, count(row_id) AS n_articles
FROM (FROM days, scopes) LEFT JOIN found USING (run_day, scope)
GROUP BY ALL
