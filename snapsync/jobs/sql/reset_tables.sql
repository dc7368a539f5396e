WITH loaded AS (SELECT table_name, row_key, max(line_id) AS line_id FROM feed_rows WHERE NOT invalid GROUP BY ALL),
pairs AS (
  SELECT row_key, token FROM loaded JOIN genre_tokens USING (line_id)
  WHERE table_name = 'title_basics' AND length(token) <= 64)
SELECT table_name, n AS rows_before, 0::BIGINT AS rows_after, n AS rows_lost
FROM (SELECT table_name, count(row_key) AS n FROM declared LEFT JOIN loaded USING (table_name) GROUP BY ALL
      UNION ALL SELECT 'genres', count(DISTINCT token) FROM pairs
      UNION ALL SELECT 'title_genres', count(*) FROM pairs)
