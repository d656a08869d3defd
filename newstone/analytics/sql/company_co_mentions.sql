WITH labelled AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS n
    FROM (SELECT DISTINCT row_id, label, tone FROM company_hits)
)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       avg(a.tone) AS avg_tone,
       count(*) * (SELECT count(DISTINCT row_id) FROM labelled) / (a.n * b.n) AS lift
FROM labelled a JOIN labelled b ON a.row_id = b.row_id AND a.label < b.label
GROUP BY a.label, b.label, a.n, b.n
HAVING count(*) >= 2
