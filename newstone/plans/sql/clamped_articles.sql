SELECT gkgrecordid, greatest(-15, least(15, a.tone)) AS tone, abs(a.tone) > 15 AS capped
FROM articles a
WHERE a.tone IS NOT NULL
