WITH cells AS (
  SELECT 'startyear' AS by_column, startyear AS term, tconst, titletype FROM titles
  UNION ALL SELECT 'genres', genres, tconst, titletype FROM titles)
SELECT request_id, by_column, count(tconst) AS n_matches, count(*) FILTER (titletype = 'movie') AS n_movies,
       min(tconst) AS first_tconst
FROM requests LEFT JOIN cells USING (by_column, term)
WHERE by_column IN ('startyear', 'genres') GROUP BY ALL
