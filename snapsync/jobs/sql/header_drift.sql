SELECT snapshot_date, folder, file_name, header_name,
       list_position(headers, header_name) AS declared_position, list_position(names, header_name) AS file_position,
       CASE WHEN file_position IS NULL THEN 'missing' WHEN declared_position IS NULL THEN 'unexpected'
            ELSE 'moved' END AS drift,
       n_lines
FROM feed_files JOIN declared USING (file_name), unnest(list_distinct(headers || names)) AS all_names(header_name)
WHERE declared_position IS DISTINCT FROM file_position
