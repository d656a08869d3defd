SELECT as_of, scope, direction, post_text, headline FROM ranking_posts
