WITH listed AS (
    SELECT *, true AS in_index FROM entities
    UNION ALL BY NAME
    SELECT *, false AS in_index FROM other_issuers ANTI JOIN entities USING (ticker)
),
all_spellings AS (
    SELECT ticker, spelling, regexp_extract(replace(spelling, '\b', ''), '^[^.]*') AS opening
    FROM listed, unnest(string_split(pattern, '|')) AS split(spelling)
),
named AS (
    SELECT DISTINCT row_id, ticker
    FROM articles JOIN all_spellings
      ON CASE WHEN contains(search_text, opening) THEN regexp_matches(search_text, spelling) END
    WHERE usable
)
SELECT record_day, scope, ticker, label, in_index, count(*) AS n_articles, avg(tone) AS avg_tone,
       count(DISTINCT domain) AS n_domains
FROM named JOIN articles USING (row_id) JOIN listed USING (ticker)
WHERE NOT needs_context
   OR row_id IN (SELECT row_id FROM matches JOIN context_terms USING (pattern))
   OR regexp_matches(search_text, '\b' || lower(ticker) || '\b')
GROUP BY ALL
