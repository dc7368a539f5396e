WITH seasons AS (
  SELECT parenttconst, coalesce(TRY_CAST(regexp_extract(seasonnumber, '^[0-9]{1,9}$') AS INTEGER), -1) AS season,
         count(*) AS n_episodes, count(rating) AS n_rated, avg(rating) AS mean_rating,
         first(tconst ORDER BY rating DESC, tconst) FILTER (rating IS NOT NULL) AS best_tconst
  FROM episodes LEFT JOIN ratings USING (tconst) WHERE parenttconst IS NOT NULL GROUP BY ALL)
SELECT parenttconst, season, primarytitle AS series_title, n_episodes, n_rated, mean_rating, best_tconst,
       lag(mean_rating) OVER (PARTITION BY parenttconst, season = -1 ORDER BY season) AS previous_mean
FROM seasons LEFT JOIN titles ON tconst = parenttconst
