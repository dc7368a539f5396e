SELECT DISTINCT ON (table_name, row_key)
       table_name, row_key, array_to_string([if(cell = '', '\N', cell) FOR cell IN filled], chr(9)) AS row_text,
       snapshot_date
FROM file_rows WHERE NOT invalid
ORDER BY snapshot_date DESC, folder DESC, line_no DESC
