WITH sized AS (
  SELECT tconst, nconst, count(*) OVER (PARTITION BY tconst) AS size
  FROM casts JOIN titles USING (tconst) WHERE titletype <> 'tvEpisode' QUALIFY size >= 4)
SELECT a.tconst AS tconst_a, b.tconst AS tconst_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.nconst = b.nconst AND a.tconst < b.tconst
GROUP BY a.tconst, b.tconst, a.size, b.size HAVING jaccard >= 0.7
