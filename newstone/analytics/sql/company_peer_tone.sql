WITH profiles AS (
    SELECT label, theme, count(*) AS n, sqrt(sum(n * n) OVER (PARTITION BY label)) AS norm
    FROM company_hits JOIN themes USING (row_id)
    GROUP BY label, theme
),
similarities AS (
    SELECT a.label, b.label AS peer, round(sum(a.n * b.n) / max(a.norm * b.norm), 9) AS cosine
    FROM profiles a JOIN profiles b ON a.theme = b.theme AND a.label <> b.label
    GROUP BY ALL
),
circles AS (
    SELECT label, list(peer ORDER BY cosine DESC, peer)[:5] AS peers FROM similarities GROUP BY label
),
daily AS (
    SELECT label, record_day, count(*) AS n_articles, avg(tone) AS avg_tone
    FROM company_hits
    GROUP BY ALL
)
SELECT own.label, own.record_day, coalesce(peers, []) AS peers, own.n_articles, own.avg_tone,
       count(other.label) AS n_peers, avg(other.avg_tone) AS peer_tone
FROM daily own
LEFT JOIN circles ON circles.label = own.label
LEFT JOIN daily other ON other.record_day = own.record_day AND list_contains(peers, other.label)
GROUP BY ALL
