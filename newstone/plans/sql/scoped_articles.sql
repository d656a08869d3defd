SELECT gkgrecordid, outlet, scope FROM articles WHERE scope IS NOT NULL
