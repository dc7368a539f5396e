WITH directed AS (
  SELECT tconst, string_agg(primaryname, '; ' ORDER BY list_position) AS director_names
  FROM crews JOIN list_tokens USING (line_id) JOIN people ON nconst = token
  WHERE column_name = 'directors' GROUP BY ALL),
leads AS (SELECT tconst, primaryname AS lead_name FROM credits JOIN people USING (nconst) WHERE ordering = '1'),
series AS (SELECT e.tconst, primarytitle AS series_title FROM episodes e JOIN titles t ON t.tconst = parenttconst)
SELECT tconst, titletype, primarytitle, startyear, averagerating, numvotes, series_title, lead_name,
       (SELECT count(*) FROM credits c WHERE c.tconst = t.tconst) AS n_credits, director_names
FROM titles t LEFT JOIN ratings USING (tconst) LEFT JOIN series USING (tconst)
LEFT JOIN leads USING (tconst) LEFT JOIN directed USING (tconst)
