SELECT gkgrecordid, url, host, domain FROM articles
