WITH entries AS (
  SELECT token AS genre_name, rating, if(rating IS NULL, NULL, votes) AS votes,
         unnest(['all', coalesce((TRY_CAST(regexp_extract(startyear, '^[0-9]{1,9}$') AS INTEGER) // 10 * 10)::VARCHAR,
                                 'unknown')]) AS decade
  FROM titles JOIN genre_tokens USING (line_id) LEFT JOIN ratings USING (tconst))
SELECT genre_name, decade, count(*) AS n_titles, count(votes) AS n_rated, coalesce(sum(votes),
       0)::BIGINT AS total_votes,
       sum(rating * votes) / nullif(sum(votes), 0) AS weighted_rating
FROM entries GROUP BY ALL
