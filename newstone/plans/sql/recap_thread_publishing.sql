WITH RECURSIVE periods AS (
    SELECT window_hours, back, TIMESTAMP '2024-01-07 22:00:00' - to_hours(back * window_hours) AS until,
           until - to_hours(window_hours) AS since
    FROM (VALUES (48), (168)) AS lengths(window_hours), (VALUES (0), (1)) AS shifts(back)
),
tones AS MATERIALIZED (
    SELECT window_hours, back, scope, label, count(*) AS n_articles, avg(tone) AS avg_tone,
           if(avg_tone < 0, '-', '+')
               || printf('%.2f', round_even(round(100 * abs(avg_tone), 9), 0) / 100) AS shown
    FROM company_hits JOIN periods
      ON record_time BETWEEN since AND until AND partition_date BETWEEN since::DATE AND until::DATE
    GROUP BY window_hours, back, scope, label
    HAVING n_articles >= 2
),
listed AS MATERIALIZED (
    SELECT window_hours, scope, label, own.n_articles, own.avg_tone,
           earlier.avg_tone AS previous_tone,
           row_number() OVER (
               PARTITION BY window_hours, scope ORDER BY own.n_articles DESC, label
           )::INT AS rank,
           concat(rank, '. ', label, ': ', own.shown, ' (', own.n_articles, ' haber)',
                  ', önceki ' || earlier.shown) AS line,
           'VARX100 Haber Özeti (' || if(scope = 'TR', 'TÜRKİYE', 'ULUSLARARASI') || ')' AS title
    FROM (FROM tones WHERE back = 0) AS own
    LEFT JOIN (FROM tones WHERE back = 1) AS earlier USING (window_hours, scope, label)
),
drafts(window_hours, scope, rank, post_no, body, ending) AS (
    SELECT window_hours, scope, rank, 1,
           format(E'{0}\n07.01.2024 22:00 UTC ({1}sa), son {1} saatte:\n\n', title, window_hours)
               || line,
           E'\n\nYatırım tavsiyesi değildir.'
    FROM listed
    WHERE rank = 1
    UNION ALL
    SELECT window_hours, scope, rank, if(fits, post_no, post_no + 1),
           if(fits, body || E'\n', format(E'{} ({}sa) [{}]\n\n', title, window_hours, post_no + 1))
               || line,
           if(fits, ending, '')
    FROM (
        SELECT *, length(body || E'\n' || line || ending) <= 280 AS fits
        FROM (SELECT * REPLACE (rank + 1 AS rank) FROM drafts)
        JOIN listed USING (window_hours, scope, rank)
    )
)
SELECT window_hours, scope, rank, label, n_articles, avg_tone, previous_tone, post_no,
       arg_max(body || ending, rank) OVER (PARTITION BY window_hours, scope, post_no) AS post_text
FROM listed JOIN drafts USING (window_hours, scope, rank)
