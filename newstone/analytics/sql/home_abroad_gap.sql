WITH sides AS (
    SELECT label, scope, count(*) AS n, avg(tone) AS mean, var_samp(tone) AS v,
           count(DISTINCT tone) > 1 AS varies
    FROM company_hits
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT label, h.n AS n_tr, a.n AS n_g20, h.mean AS tone_tr, a.mean AS tone_g20,
       h.mean - a.mean AS gap,
       CASE WHEN h.varies OR a.varies THEN gap / sqrt(h.v / h.n + a.v / a.n) END AS t_value
FROM sides h JOIN sides a USING (label)
WHERE h.scope = 'TR' AND a.scope = 'G20'
