SELECT gkgrecordid, record_time FROM articles
