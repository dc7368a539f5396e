SELECT snapshot_date, folder, file_name, line_no, len(fields) < len(names) AS padded, line_text
FROM file_rows WHERE NOT skipped
