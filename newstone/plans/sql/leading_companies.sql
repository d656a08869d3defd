SELECT *, (SELECT count(*) FROM keyword_hits h WHERE h.ticker = l.ticker) AS n_hits
FROM leaders l
