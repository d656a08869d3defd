SELECT *, (SELECT count(*) FROM company_hits h WHERE h.ticker = c.ticker) AS n_hits
FROM companies c
