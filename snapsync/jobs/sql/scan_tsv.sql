SELECT snapshot_date, folder, line_no, cells[1] AS tconst, cells[2] AS titletype, cells[3] AS primarytitle,
       cells[4] AS originaltitle, cells[5] AS isadult, cells[6] AS startyear, cells[7] AS endyear,
       cells[8] AS runtimeminutes, cells[9] AS genres
FROM file_rows WHERE table_name = 'title_basics' AND NOT skipped
