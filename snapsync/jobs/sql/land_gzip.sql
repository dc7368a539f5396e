SELECT snapshot_date, folder, file_name, line_no, line_text FROM file_lines
