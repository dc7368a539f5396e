WITH tokens AS (
  SELECT tconst, token, lower(strip_accents(token)) AS folded FROM titles JOIN genre_tokens USING (line_id)),
spellings AS (SELECT token, folded, count(*) AS n_titles FROM tokens GROUP BY ALL),
families AS (SELECT folded, min(token) AS least, count(DISTINCT tconst) AS n_group_titles FROM tokens GROUP BY ALL),
known AS (
  SELECT lower(strip_accents(genre_name)) AS folded, min(genre_id) AS genre_id, arg_min(genre_name, genre_id) AS stored
  FROM known_genres GROUP BY ALL)
SELECT token, genre_id, coalesce(stored, least) AS genre_name, n_titles, n_group_titles
FROM spellings JOIN families USING (folded) LEFT JOIN known USING (folded)
