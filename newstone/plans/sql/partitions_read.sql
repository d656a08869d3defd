SELECT run_day, partition_date, count(*) AS n_rows
FROM news JOIN days_read USING (partition_date)
GROUP BY ALL
