SELECT k.*, count(row_id) AS n_hits
FROM (SELECT DISTINCT kind, ticker, label, pattern FROM keywords) k
LEFT JOIN keyword_hits h
  ON h.label = k.label AND h.pattern = k.pattern AND h.ticker IS NOT DISTINCT FROM k.ticker
GROUP BY ALL
