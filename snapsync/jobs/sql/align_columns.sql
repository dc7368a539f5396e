SELECT snapshot_date, folder, line_no, raw[1] AS tconst, raw[2] AS ordering, raw[3] AS nconst, raw[4] AS category,
       raw[5] AS job, raw[6] AS characters
FROM file_rows WHERE table_name = 'title_principals' AND NOT skipped
