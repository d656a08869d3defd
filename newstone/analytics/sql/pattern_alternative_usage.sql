WITH listed AS (
    SELECT ticker, pattern, generate_subscripts(string_split(pattern, '|'), 1)::INT AS alt_no,
           unnest(string_split(pattern, '|')) AS spelling
    FROM entities
),
found AS (
    SELECT ticker, alt_no, record_time, count(*) OVER (PARTITION BY row_id, ticker) AS n_spellings
    FROM listed JOIN spelling_matches USING (pattern, spelling) JOIN articles USING (row_id)
)
SELECT ticker, alt_no, spelling AS alternative, count(n_spellings) AS n_rows,
       count(*) FILTER (n_spellings = 1) AS n_sole, max(record_time) AS last_seen
FROM listed LEFT JOIN found USING (ticker, alt_no)
GROUP BY ALL
