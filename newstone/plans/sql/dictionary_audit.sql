SELECT check_name, observed, expected::BIGINT AS expected, coalesce(expected = observed, true) AS passed
FROM (VALUES
    ('companies', (SELECT count(*) FROM entities), 100),
    ('gauge_keywords', (SELECT count(*) FROM keywords), 28),
    ('repeated_tickers',
     (SELECT count(*) FROM (SELECT ticker FROM entities GROUP BY ticker HAVING count(*) > 1)), 0),
    ('repeated_labels',
     (SELECT count(*) FROM (SELECT label FROM entities GROUP BY label HAVING count(*) > 1)), 0),
    ('unknown_watchlist',
     (SELECT count(*) FROM (SELECT ticker FROM watchlist EXCEPT SELECT ticker FROM entities)), 0),
    ('safe', (SELECT count(*) FROM entities WHERE NOT needs_context), NULL),
    ('ambiguous', (SELECT count(*) FROM entities WHERE needs_context), NULL)
) AS checks(check_name, observed, expected)
