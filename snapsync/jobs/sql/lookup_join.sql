SELECT tconst, genre_id, list_position
FROM titles JOIN genre_tokens USING (line_id) JOIN known_genres ON genre_name = token
