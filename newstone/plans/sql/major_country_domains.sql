SELECT domain, countrycode, count(*) AS n_articles, avg(tone) AS avg_tone
FROM articles JOIN main_countries USING (domain)
WHERE usable AND countrycode IN ('US', 'GB', 'DE', 'FR', 'JP', 'CN')
GROUP BY ALL
