WITH per_domain AS (
    SELECT as_of, scope, label, domain, count(*) AS n
    FROM company_hits JOIN windows USING (row_id) SEMI JOIN ranking_runs USING (as_of, scope)
    GROUP BY ALL
)
SELECT as_of, scope, label, sum(n)::BIGINT AS n_articles, count(domain) AS n_domains,
       first(domain ORDER BY n DESC, domain) FILTER (domain IS NOT NULL) AS main_domain,
       coalesce(max(n) FILTER (domain IS NOT NULL), 0) / n_articles AS main_share,
       main_share > 0.6 AS concentrated, n_domains = 1 AS single_source
FROM per_domain
GROUP BY as_of, scope, label
HAVING n_articles >= 2
