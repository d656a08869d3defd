SELECT partition_date, count(*) AS n_rows, count(*) - count(record_time) AS n_bad_id,
       count(*) FILTER (record_day <> partition_date) AS n_misfiled,
       count(*) FILTER (loaded_at > record_time + INTERVAL 30 MINUTE) AS n_late,
       count(gkgrecordid) - count(DISTINCT gkgrecordid) AS n_repeated_ids,
       count(*) - count(outlet) AS n_no_outlet, count(*) - count(domain) AS n_no_domain,
       count(*) FILTER (coalesce(v2themes, '') = '') AS n_no_themes,
       count(*) - count(v2tone) AS n_null_tone, count(v2tone) - count(tone) AS n_bad_tone,
       count(*) FILTER (abs(tone) > 15) AS n_extreme_tone
FROM articles
GROUP BY partition_date
