SELECT domain, scope, countrycode, count(*) AS n_rows, avg(tone) AS avg_tone,
       count(*) / any_value(n_scope) AS scope_share
FROM (SELECT *, count(*) OVER (PARTITION BY scope) AS n_scope FROM articles WHERE usable)
JOIN main_countries USING (domain)
WHERE scope = 'G20' AND countrycode = 'TR' OR scope = 'TR' AND countrycode <> 'TR'
GROUP BY ALL
