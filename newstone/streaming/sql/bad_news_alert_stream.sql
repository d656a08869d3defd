WITH hourly AS (
    SELECT label, record_hour, avg(tone) AS tone FROM punctual_hits GROUP BY ALL HAVING count(*) >= 2
),
bad_hours AS (
    SELECT label, record_hour,
           (SELECT min(g.record_hour) FROM hourly g
            WHERE g.label = b.label AND g.record_hour > b.record_hour AND g.tone > -1) AS cleared_hour
    FROM hourly b
    WHERE tone <= -3
),
alerts AS (SELECT label, min(record_hour) AS opened_hour, cleared_hour FROM bad_hours GROUP BY ALL)
SELECT label, opened_hour, cleared_hour, count(*) AS n_hours, min(tone) AS worst_tone
FROM alerts JOIN hourly USING (label)
WHERE record_hour >= opened_hour AND record_hour < coalesce(cleared_hour, 'infinity')
GROUP BY ALL
