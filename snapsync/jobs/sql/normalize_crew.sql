SELECT tconst, if(column_name = 'directors', 'director', 'writer') AS crew_role, token AS nconst, list_position,
       p.nconst IS NOT NULL AS person_exists, primaryname
FROM crews JOIN list_tokens USING (line_id) LEFT JOIN people p ON p.nconst = token
WHERE column_name IN ('directors', 'writers')
