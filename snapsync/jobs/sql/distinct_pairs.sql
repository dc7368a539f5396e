SELECT tconst, token, list_position FROM titles JOIN genre_tokens USING (line_id)
