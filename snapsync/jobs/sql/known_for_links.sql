SELECT p.nconst, token AS tconst, list_position, t.tconst IS NOT NULL AS title_exists, primarytitle,
       (SELECT count(*) FROM credits c WHERE c.tconst = token AND c.nconst = p.nconst) AS n_credits
FROM people p JOIN list_tokens USING (line_id) LEFT JOIN titles t ON t.tconst = token
WHERE column_name = 'knownfortitles'
