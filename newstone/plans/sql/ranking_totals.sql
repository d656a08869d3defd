SELECT as_of, scope, direction, total_articles, total_companies_qualified FROM rankings
