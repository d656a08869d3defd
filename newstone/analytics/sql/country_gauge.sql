WITH located AS (
    SELECT as_of, coalesce(countrycode, 'unknown') AS countrycode, label, domain, tone
    FROM gauge_hits LEFT JOIN main_countries USING (domain)
),
volumes AS (
    SELECT as_of, countrycode, count(*) AS n_articles, count(DISTINCT domain) AS n_domains
    FROM located
    GROUP BY ALL
),
labels AS (
    SELECT as_of, countrycode, label, avg(tone) AS mean FROM located GROUP BY ALL HAVING count(*) >= 3
)
SELECT as_of, countrycode, avg(mean) AS gauge, n_articles, n_domains, count(label) AS n_keywords
FROM volumes LEFT JOIN labels USING (as_of, countrycode)
GROUP BY ALL
