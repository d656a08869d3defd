SELECT gkgrecordid, v2tone, tone FROM articles
