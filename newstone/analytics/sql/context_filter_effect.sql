SELECT ticker, count(row_id) AS n_named, count(*) FILTER (in_market) AS n_market,
       count(*) FILTER (confirmed AND NOT in_market) AS n_ticker_only,
       count(*) FILTER (NOT confirmed) AS n_rejected,
       avg(tone) FILTER (confirmed) AS kept_tone, avg(tone) FILTER (NOT confirmed) AS rejected_tone
FROM entities LEFT JOIN (FROM company_mentions WHERE usable) USING (ticker)
WHERE entities.needs_context
GROUP BY ticker
