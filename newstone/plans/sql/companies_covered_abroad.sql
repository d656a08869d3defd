SELECT run_day, label, count(*) AS with_filter
FROM field_mentions JOIN days_read USING (partition_date)
WHERE financial AND scope = 'G20' AND kind = 'company'
GROUP BY ALL
