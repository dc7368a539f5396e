SELECT table_name, row_key, row_text, string_agg(DISTINCT token, ',' ORDER BY token) AS genre_names
FROM synced_file_rows LEFT JOIN synced_file_genres USING (table_name, snapshot_date, row_key)
WHERE snapshot_date = (SELECT min(snapshot_date) FROM feed_lines)
GROUP BY ALL
