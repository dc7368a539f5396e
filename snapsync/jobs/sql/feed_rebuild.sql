WITH pairs AS (
  SELECT snapshot_date, row_key, token FROM synced_rows JOIN genre_tokens USING (line_id)
  WHERE table_name = 'title_basics' AND length(token) <= 64),
keys AS (
  SELECT table_name, row_key, bool_or(snapshot_date < newest) AS was, bool_or(snapshot_date = newest) AS stays
  FROM (SELECT *, (SELECT max(snapshot_date) FROM calendar) AS newest
        FROM (SELECT table_name, snapshot_date, row_key FROM synced_rows
              UNION ALL SELECT 'genres', snapshot_date, token FROM pairs
              UNION ALL SELECT 'title_genres', snapshot_date, row_key || chr(9) || token FROM pairs))
  GROUP BY ALL)
SELECT table_name, count(*) FILTER (was) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(*) FILTER (was AND NOT stays) AS rows_lost
FROM (SELECT table_name FROM declared UNION ALL VALUES ('genres'), ('title_genres')) LEFT JOIN keys USING (table_name)
GROUP BY ALL
