WITH first_lines AS (
    SELECT first(line_id ORDER BY loaded_at, line_id) AS line_id
    FROM records
    WHERE line_id IS NOT NULL AND record_time IS NOT NULL
    GROUP BY gkgrecordid
)
SELECT gkgrecordid, ticker, line_id, record_time, scope, tone, countrycode
FROM record_mentions JOIN first_lines USING (line_id) LEFT JOIN main_countries USING (domain)
WHERE usable AND confirmed
