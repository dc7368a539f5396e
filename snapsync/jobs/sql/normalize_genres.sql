WITH pairs AS (
  SELECT tconst, token, min(snapshot_date) AS added_on
  FROM weekly_titles JOIN genre_tokens USING (line_id) WHERE length(token) <= 64 GROUP BY ALL),
dimension AS (SELECT token, row_number() OVER (ORDER BY min(added_on), token) AS id FROM pairs GROUP BY token)
SELECT tconst, id::INTEGER AS genre_id, token AS genre_name, added_on FROM pairs JOIN dimension USING (token)
