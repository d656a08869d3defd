SELECT as_of, post_text FROM gauge_posts
