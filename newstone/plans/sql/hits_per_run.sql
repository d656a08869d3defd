SELECT as_of, 'gauge' AS job_type, gkgrecordid, ticker, label, record_time, scope, tone
FROM gauge_hits
UNION ALL
SELECT as_of, job_type, gkgrecordid, ticker, label, record_time, scope, tone
FROM ranking_hits
