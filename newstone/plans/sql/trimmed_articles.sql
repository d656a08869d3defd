SELECT gkgrecordid, tone FROM articles WHERE tone BETWEEN -15 AND 15
