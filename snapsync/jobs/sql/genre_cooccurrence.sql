WITH tagged AS (
  SELECT tconst, token, count(*) OVER (PARTITION BY token) AS size FROM titles JOIN genre_tokens USING (line_id))
SELECT a.token AS genre_a, b.token AS genre_b, count(*) AS n_titles,
       count(*) * (SELECT count(DISTINCT tconst) FROM tagged) / (a.size * b.size) AS lift,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM tagged a JOIN tagged b ON a.tconst = b.tconst AND a.token < b.token
GROUP BY a.token, b.token, a.size, b.size
