WITH days AS (SELECT snapshot_date AS day FROM title_basics UNION SELECT snapshot_date FROM title_ratings),
title_states AS (
  SELECT DISTINCT ON (day, tconst) day, tconst, line_id FROM days JOIN weekly_titles ON snapshot_date <= day
  ORDER BY snapshot_date DESC),
rating_states AS (
  SELECT DISTINCT ON (day, tconst) day, tconst, numvotes FROM days JOIN weekly_ratings ON snapshot_date <= day
  ORDER BY snapshot_date DESC)
SELECT day AS snapshot_date, token AS genre_name, count(*) AS n_titles,
       coalesce(sum(TRY_CAST(regexp_extract(numvotes, '^[0-9]{1,9}$') AS BIGINT)), 0)::BIGINT AS total_votes
FROM title_states JOIN genre_tokens USING (line_id) LEFT JOIN rating_states USING (day, tconst)
GROUP BY ALL
