SELECT gkgrecordid, ticker, label, record_time, scope, tone FROM company_hits
