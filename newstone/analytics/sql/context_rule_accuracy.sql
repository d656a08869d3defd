WITH cases AS (
    SELECT ticker, avg(about_company::INT) > 0.5 AS meant,
           EXISTS (
               FROM company_mentions m
               WHERE confirmed AND m.gkgrecordid = r.gkgrecordid AND m.ticker = r.ticker
           ) AS found
    FROM mention_reviews r SEMI JOIN entities USING (ticker) SEMI JOIN news USING (gkgrecordid)
    GROUP BY r.gkgrecordid, r.ticker
    HAVING avg(about_company::INT) <> 0.5
)
SELECT ticker, count(*) FILTER (found AND meant) AS true_pos,
       count(*) FILTER (found AND NOT meant) AS false_pos,
       count(*) FILTER (NOT found AND meant) AS false_neg,
       count(*) FILTER (NOT found AND NOT meant) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS rule_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS rule_recall
FROM cases
GROUP BY ticker
