SELECT record_day, ticker, label, count(*) AS n_articles, avg(tone) AS avg_tone
FROM state_hits
WHERE since <= loaded_at AND loaded_at < until
GROUP BY ALL
