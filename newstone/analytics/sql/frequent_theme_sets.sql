WITH RECURSIVE baskets AS (
    SELECT min(row_id) AS row_id
    FROM company_mentions
    WHERE confirmed AND v2themes IS NOT NULL
    GROUP BY v2themes
),
items AS (SELECT *, (SELECT count(*) FROM baskets) AS n_all FROM baskets JOIN themes USING (row_id)),
held AS (
    SELECT row_id, theme AS theme_set, theme AS last_theme, 1 AS n_themes, n_all
    FROM items
    QUALIFY count(*) OVER (PARTITION BY theme) >= greatest(5, n_all / 100)
    UNION ALL
    SELECT row_id, theme_set || ';' || theme, theme, n_themes + 1, n_all
    FROM held JOIN items USING (row_id, n_all)
    WHERE theme > last_theme
    QUALIFY count(*) OVER (PARTITION BY theme_set, theme) >= greatest(5, n_all / 100)
)
SELECT theme_set, n_themes, count(*) AS n_baskets, count(*) / n_all AS support,
       EXISTS (FROM theme_terms WHERE contains(lower(theme_set), term)) AS financial
FROM held
GROUP BY theme_set, n_themes, n_all
