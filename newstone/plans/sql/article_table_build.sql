SELECT gkgrecordid, partition_date, record_time, scope, host, domain, tone, financial, usable,
       search_text
FROM articles
