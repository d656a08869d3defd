WITH stats AS (
    SELECT as_of, direction, label, count(*) AS n_articles, avg(tone) AS avg_tone,
           count(DISTINCT countrycode) AS n_countries
    FROM company_hits JOIN windows USING (row_id) JOIN main_countries USING (domain)
    JOIN ranking_runs r USING (as_of)
    WHERE r.scope = 'G20' AND countrycode IN ('US', 'GB', 'DE', 'FR', 'JP', 'CN')
    GROUP BY ALL
)
SELECT as_of, direction, row_number() OVER (run ORDER BY abs(avg_tone) DESC, label)::INT AS rank,
       label, n_articles, avg_tone, n_countries
FROM stats
WHERE n_articles >= 2 AND (avg_tone >= 0) = (direction = 'positive')
WINDOW run AS (PARTITION BY as_of, direction)
QUALIFY rank <= 10 AND count(*) OVER run >= 3
