WITH RECURSIVE steps AS (SELECT tconst, parenttconst FROM episodes WHERE parenttconst IS NOT NULL),
rooted(tconst, root_tconst, depth) AS (
  SELECT tconst, tconst, 0
  FROM (SELECT tconst FROM episodes UNION SELECT parenttconst FROM steps EXCEPT SELECT tconst FROM steps)
  UNION ALL
  SELECT s.tconst, root_tconst, depth + 1 FROM steps s JOIN rooted r ON r.tconst = parenttconst)
SELECT e.tconst, root_tconst, depth, titletype AS root_type, root_tconst IS NULL AS loops
FROM episodes e LEFT JOIN rooted USING (tconst) LEFT JOIN titles t ON t.tconst = root_tconst
