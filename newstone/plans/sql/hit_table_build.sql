SELECT 'gauge' AS dictionary, label, ticker, gkgrecordid, record_time, scope, domain, tone
FROM keyword_hits
UNION ALL
SELECT 'ranking', label, ticker, gkgrecordid, record_time, scope, domain, tone
FROM company_hits
