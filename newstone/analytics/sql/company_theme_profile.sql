WITH labelled AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS n_label
    FROM (SELECT DISTINCT row_id, label, tone FROM company_hits)
),
themed AS (
    SELECT row_id, theme, count(*) OVER (PARTITION BY theme) AS n_theme
    FROM articles JOIN themes USING (row_id)
    WHERE usable
),
pairs AS (
    SELECT label, theme, count(*) AS n_rows,
           count(*) * (SELECT count(*) FROM articles WHERE usable) / (n_label * n_theme) AS lift,
           avg(tone) AS avg_tone
    FROM labelled JOIN themed USING (row_id)
    GROUP BY label, theme, n_label, n_theme
    HAVING count(*) >= 5
)
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY lift DESC, n_rows DESC, theme)::INT AS rank,
       theme, n_rows, lift, avg_tone
FROM pairs
QUALIFY rank <= 5
