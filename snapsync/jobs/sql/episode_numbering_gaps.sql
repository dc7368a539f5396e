WITH numbers AS (
  SELECT parenttconst, TRY_CAST(regexp_extract(seasonnumber, '^[0-9]{1,9}$') AS INTEGER) AS season,
         TRY_CAST(regexp_extract(episodenumber, '^[0-9]{1,9}$') AS INTEGER) AS number, count(*) AS n
  FROM episodes WHERE parenttconst IS NOT NULL AND season IS NOT NULL AND number IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, lead(number) OVER (PARTITION BY parenttconst, season ORDER BY number) AS following FROM numbers)
SELECT parenttconst, season, 'repeat' AS problem, number AS from_number, number AS to_number, n AS n_episodes
FROM numbers WHERE n > 1
UNION ALL
SELECT parenttconst, season, 'gap', number + 1, following - 1, following - number - 1
FROM steps WHERE following > number + 1
