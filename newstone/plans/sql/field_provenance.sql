WITH flagged AS (
    SELECT run_day, ticker, list_select(in_field, [1, 3, 4, 2, 5, 6]) AS hits
    FROM field_mentions JOIN days_read USING (partition_date)
    WHERE scope = 'TR' AND kind = 'company'
)
SELECT run_day, ticker,
       array_to_string(list_transform(
           hits, lambda hit: CASE WHEN hit THEN 'T' WHEN NOT hit THEN 'F' ELSE 'N' END
       ), '') AS flags,
       array_to_string(list_filter(
           ['V2Themes', 'V2Orgs', 'AllNames', 'V2Persons', 'Extras', 'URL'], lambda name, i: hits[i]
       ), ', ') AS found_in,
       count(*) AS cnt
FROM flagged
GROUP BY ALL
