SELECT gkgrecordid, v2themes FROM articles WHERE financial
