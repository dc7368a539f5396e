WITH tokens AS (
  SELECT nconst, token, lower(strip_accents(token)) AS folded, list_position
  FROM people JOIN list_tokens USING (line_id) WHERE column_name = 'primaryprofession'),
dimension AS (
  SELECT folded, row_number() OVER (ORDER BY min(token))::INTEGER AS profession_id, min(token) AS profession_name
  FROM tokens GROUP BY folded)
SELECT nconst, profession_id, profession_name, min(list_position) AS list_position
FROM tokens JOIN dimension USING (folded) GROUP BY ALL
