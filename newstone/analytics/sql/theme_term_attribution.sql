WITH found AS (
    SELECT term, count(*) OVER (PARTITION BY row_id) AS n_terms,
           regexp_matches(lower(v2themes), '(^|[^a-z])' || term) AS starts_a_word
    FROM articles JOIN theme_terms ON contains(lower(v2themes), term)
),
theme_sizes AS (SELECT lower(theme) AS name, count(DISTINCT row_id) AS n FROM themes GROUP BY ALL)
SELECT term, count(n_terms) AS n_rows, count(*) FILTER (n_terms = 1) AS n_sole,
       count(*) FILTER (NOT starts_a_word) AS n_inside_word,
       (SELECT first(name ORDER BY n DESC, name) FROM theme_sizes WHERE contains(name, term))
           AS top_theme
FROM theme_terms LEFT JOIN found USING (term)
GROUP BY term
