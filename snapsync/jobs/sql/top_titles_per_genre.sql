SELECT token AS genre_name, titletype,
       row_number() OVER (PARTITION BY token, titletype ORDER BY rating DESC, votes DESC, tconst)::INTEGER AS place,
       tconst, primarytitle, rating, votes
FROM titles JOIN genre_tokens USING (line_id) JOIN ratings USING (tconst)
WHERE titletype IS NOT NULL AND rating IS NOT NULL AND votes >= 100
QUALIFY place <= 10
