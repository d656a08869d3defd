SELECT domain,
       first(countrycode ORDER BY cnt DESC NULLS LAST, countrycode) FILTER (countrycode <> '')
           AS countrycode,
       max(cnt) AS cnt
FROM outlets
WHERE domain <> ''
GROUP BY domain
