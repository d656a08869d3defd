SELECT gkgrecordid, search_text FROM articles
