SELECT partition_date, coalesce(scope, 'none') AS scope, count(*) AS n_rows,
       count(*) FILTER (stage >= 1) AS n_timed, count(*) FILTER (stage >= 2) AS n_toned,
       count(*) FILTER (stage >= 3) AS n_in_range, count(*) FILTER (stage >= 4) AS n_financial,
       count(*) FILTER (stage >= 5) AS n_named, count(*) FILTER (stage >= 6) AS n_confirmed
FROM (
    SELECT partition_date, scope,
           CASE WHEN record_time IS NULL THEN 0 WHEN tone IS NULL THEN 1 WHEN abs(tone) > 15 THEN 2
                WHEN NOT financial THEN 3
                WHEN row_id NOT IN (SELECT row_id FROM company_mentions) THEN 4
                WHEN row_id NOT IN (SELECT row_id FROM company_mentions WHERE confirmed) THEN 5
                ELSE 6 END AS stage
    FROM articles
)
GROUP BY ALL
