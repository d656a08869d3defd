WITH found AS (FROM field_mentions JOIN days_read USING (partition_date))
SELECT run_day, scope, kind, label, count(row_id) AS no_filter,
       count(*) FILTER (financial) AS with_filter,
       100 * with_filter / nullif(no_filter, 0) AS pct,
       no_filter > 0 AND with_filter = 0 AS all_dropped
FROM (SELECT DISTINCT run_day, scope, kind, label FROM days, scopes, keywords)
LEFT JOIN found USING (run_day, scope, kind, label)
GROUP BY run_day, scope, kind, label
