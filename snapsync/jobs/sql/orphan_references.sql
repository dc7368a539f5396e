WITH mentions(table_name, column_name, missing_key) AS (
  SELECT 'title_crew', 'tconst', tconst FROM crews
  UNION ALL SELECT 'title_episode', 'tconst', tconst FROM episodes
  UNION ALL SELECT 'title_episode', 'parenttconst', parenttconst FROM episodes
  UNION ALL SELECT 'title_principals', 'tconst', tconst FROM credits
  UNION ALL SELECT 'title_principals', 'nconst', nconst FROM credits
  UNION ALL SELECT 'title_ratings', 'tconst', tconst FROM ratings
  UNION ALL SELECT 'name_basics', column_name, token FROM people JOIN list_tokens USING (line_id)
            WHERE column_name = 'knownfortitles'
  UNION ALL SELECT 'title_crew', column_name, token FROM crews JOIN list_tokens USING (line_id)
            WHERE column_name IN ('directors', 'writers'))
SELECT *, count(*) AS n_rows FROM mentions
WHERE missing_key IS NOT NULL
  AND if(column_name IN ('nconst', 'directors', 'writers'),
         missing_key NOT IN (SELECT nconst FROM people), missing_key NOT IN (SELECT tconst FROM titles))
GROUP BY ALL
