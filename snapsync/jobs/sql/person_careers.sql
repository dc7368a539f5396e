WITH work AS (
  SELECT nconst, count(*) AS n_titles, min(year) AS first_year, max(year) AS last_year, avg(rating) AS mean_rating,
         first(tconst ORDER BY votes DESC, tconst) FILTER (votes IS NOT NULL) AS best_known_tconst
  FROM casts LEFT JOIN ratings USING (tconst)
  LEFT JOIN (SELECT tconst, TRY_CAST(regexp_extract(startyear, '^[0-9]{1,9}$') AS INTEGER) AS year FROM titles)
    USING (tconst)
  GROUP BY ALL),
roles AS (
  SELECT nconst, sum(n)::BIGINT AS n_credits, any_value(category ORDER BY n DESC, category) AS main_category
  FROM (SELECT nconst, category, count(*) AS n FROM credits GROUP BY ALL) GROUP BY ALL)
SELECT nconst, primaryname, n_credits, n_titles, main_category, first_year, last_year, mean_rating, best_known_tconst
FROM work JOIN roles USING (nconst) LEFT JOIN people USING (nconst)
