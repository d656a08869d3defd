WITH counts AS (
    SELECT scope, organisation, count(*) AS n_rows, count(DISTINCT outlet) AS n_outlets,
           min(partition_date) AS first_day
    FROM articles JOIN organisations USING (row_id)
    WHERE financial AND scope IS NOT NULL
    GROUP BY ALL
),
known AS (
    FROM spellings
    WHERE pattern IN (SELECT pattern FROM entities UNION SELECT pattern FROM market_terms)
)
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY n_rows DESC, organisation)::INT AS rank,
       organisation, n_rows, n_outlets, first_day
FROM counts ANTI JOIN known
  ON CASE WHEN contains(lower(organisation), opening)
          THEN regexp_matches(lower(organisation), spelling) END
QUALIFY rank <= 100
