SELECT column_name, token, count(DISTINCT line_id) AS n_rows, count(*) AS n_mentions,
       n_rows - count(DISTINCT line_id) FILTER (list_position <= 3) AS n_lost
FROM list_entries
JOIN (SELECT 'genres' AS column_name, line_id FROM titles UNION ALL SELECT 'primaryprofession', line_id FROM people)
  USING (column_name, line_id)
GROUP BY column_name, token
