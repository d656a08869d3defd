SELECT gkgrecordid, documentidentifier, v2tone, partition_date, loaded_at, kept_as,
       strlen(concat(gkgrecordid, sourcecommonname, documentidentifier, v2themes, v2persons,
                     v2organizations, allnames, extras, v2tone)) AS n_bytes
FROM (
    SELECT *,
           CASE WHEN partition_date >= DATE '2024-01-03' THEN 'recent'
                WHEN row_id IN (SELECT row_id FROM keyword_hits UNION SELECT row_id FROM company_hits)
                THEN 'evidence'
                WHEN gkgrecordid IN (SELECT gkgrecordid FROM mention_reviews) THEN 'reviewed'
           END AS kept_as
    FROM articles
)
WHERE kept_as IS NOT NULL
