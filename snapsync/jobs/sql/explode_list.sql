SELECT tconst, list_position, token
FROM titles JOIN list_entries USING (line_id) WHERE column_name = 'genres' AND list_position <= 3
