SELECT snapshot_date, folder, file_name, table_name, n_lines,
       CASE WHEN table_name IS NULL THEN 'unknown_name'
            WHEN NOT list_has_all(names, headers[:n_key]) THEN 'missing_key'
            WHEN n_lines = 0 THEN 'no_rows'
            ELSE 'ok' END AS status
FROM feed_files LEFT JOIN declared USING (file_name)
