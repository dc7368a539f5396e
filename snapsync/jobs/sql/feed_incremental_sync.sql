WITH kept AS (
  SELECT table_name, row_key, arg_max(row_text, snapshot_date) AS row_text
  FROM synced_file_rows WHERE written GROUP BY ALL)
SELECT table_name, row_key, row_text, string_agg(DISTINCT token, ',' ORDER BY token) AS genre_names
FROM kept LEFT JOIN synced_file_genres USING (table_name, row_key)
GROUP BY ALL
