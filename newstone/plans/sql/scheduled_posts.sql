SELECT as_of, 'gauge' AS job_type, strftime(as_of, '%Y%m%d_%H%M') AS run_tag, n_articles,
       false AS skipped, NULL::VARCHAR AS reason, post_text
FROM gauge_posts
UNION ALL
SELECT as_of, job_type, strftime(as_of, '%Y%m%d_%H%M'), total_articles, reason IS NOT NULL, reason,
       post_text
FROM rankings LEFT JOIN ranking_posts USING (as_of, scope, direction)
