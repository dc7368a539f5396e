WITH pairs AS (
  SELECT tconst, token, min(snapshot_date) AS added_on
  FROM weekly_crews JOIN list_tokens USING (line_id) WHERE column_name = 'writers' GROUP BY ALL),
dimension AS (SELECT token, row_number() OVER (ORDER BY min(added_on), token) AS writer_id FROM pairs GROUP BY token)
SELECT tconst, writer_id, token AS nconst, added_on FROM pairs JOIN dimension USING (token)
