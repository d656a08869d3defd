WITH probes AS (
    SELECT unnest(['zuvar', 'vakfı|\bodası\b', 'merger.?talks', '\bilvara\b.*council', '\bqqzz\b'])
               AS pattern
),
found AS (
    SELECT *, list_transform(fields, lambda field: regexp_matches(lower(field), pattern)) AS in_field
    FROM articles, probes
    WHERE list_contains(in_field, true)
),
caught AS (
    SELECT pattern, scope, trim(regexp_replace(item, ',[0-9]+$', ''), ' ') AS name,
           count(DISTINCT row_id) AS n
    FROM (SELECT *, unnest(string_split(concat_ws(';', v2persons, v2organizations, allnames), ';'))
                        AS item
          FROM found)
    WHERE regexp_matches(lower(name), pattern)
    GROUP BY ALL
),
name_summaries AS (
    SELECT pattern, scope, count(*) AS n_names, first(name ORDER BY n DESC, name) AS top_name
    FROM caught
    GROUP BY ALL
)
SELECT pattern, scope, count(row_id) AS n_rows, count(row_id) FILTER (financial) AS n_financial,
       count(row_id) FILTER (row_id NOT IN (SELECT row_id FROM company_mentions WHERE confirmed))
           AS n_new,
       [count(*) FILTER (in_field[1]), count(*) FILTER (in_field[2]), count(*) FILTER (in_field[3]),
        count(*) FILTER (in_field[4]), count(*) FILTER (in_field[5]), count(*) FILTER (in_field[6])]
           AS n_by_field,
       coalesce(max(n_names), 0) AS n_names, max(top_name) AS top_name
FROM (FROM probes, scopes)
LEFT JOIN found USING (pattern, scope) LEFT JOIN name_summaries USING (pattern, scope)
GROUP BY pattern, scope
