SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS n_titles,
       count(DISTINCT coalesce(parenttconst, tconst)) AS n_works
FROM casts a JOIN casts b USING (tconst) LEFT JOIN episodes USING (tconst)
WHERE a.nconst < b.nconst GROUP BY ALL HAVING n_works >= 2
