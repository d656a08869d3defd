WITH found AS (FROM field_mentions JOIN days_read USING (partition_date) WHERE financial)
SELECT run_day, scope, kind, count(row_id) AS with_filter
FROM (SELECT DISTINCT run_day, scope, kind FROM days, scopes, keywords)
LEFT JOIN found USING (run_day, scope, kind)
GROUP BY ALL
