WITH sections(section, scope, kind) AS (
    VALUES ('terms_tr', 'TR', 'term'), ('watchlist_tr', 'TR', 'company'),
           ('watchlist_g20', 'G20', 'company')
),
found AS (FROM field_mentions JOIN days_read USING (partition_date))
SELECT run_day, section, label, count(row_id) AS no_filter,
       count(*) FILTER (financial) AS with_filter,
       100 * with_filter / nullif(no_filter, 0) AS pct,
       no_filter > 0 AND with_filter = 0 AS all_dropped
FROM (SELECT DISTINCT run_day, section, scope, kind, label FROM days, sections JOIN keywords USING (kind))
LEFT JOIN found USING (run_day, scope, kind, label)
GROUP BY run_day, section, label
HAVING section <> 'watchlist_g20' OR with_filter > 0
UNION ALL BY NAME
SELECT run_day, 'totals' AS section, 'terms_tr' AS label,
       count(*) FILTER (financial AND scope = 'TR' AND kind = 'term') AS with_filter
FROM days LEFT JOIN found USING (run_day)
GROUP BY run_day
UNION ALL BY NAME
SELECT run_day, 'totals' AS section, 'financial_tr' AS label,
       count(*) FILTER (financial AND scope = 'TR') AS with_filter
FROM days_read LEFT JOIN articles USING (partition_date)
GROUP BY run_day
