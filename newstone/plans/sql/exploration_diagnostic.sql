SELECT run_day, row_number() OVER (PARTITION BY run_day ORDER BY cnt DESC, org)::INT AS rank, org, cnt
FROM (
    SELECT run_day, list_filter(string_split(v2organizations, ';'), lambda item: item <> '')[1] AS org,
           count(*) AS cnt
    FROM articles JOIN days_read USING (partition_date)
    WHERE financial AND scope = 'TR'
    GROUP BY ALL
)
WHERE length(org) > 2
QUALIFY rank <= 30
