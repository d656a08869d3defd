SELECT strftime(as_of, '%Y%m%d_%H%M') AS run_tag, 'gauge' AS job_type, post_text
FROM gauge_posts
UNION ALL
SELECT strftime(as_of, '%Y%m%d_%H%M'), job_type, post_text
FROM ranking_posts JOIN ranking_runs USING (as_of, scope, direction)
