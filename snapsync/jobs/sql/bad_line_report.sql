SELECT snapshot_date, folder, file_name, line_no,
       CASE WHEN line_text = '' THEN 'empty'
            WHEN len(fields) > len(names) THEN 'too_many_cells'
            WHEN len(fields) < len(names) THEN 'too_few_cells'
            WHEN line_text = header THEN 'repeated_header' END AS problem,
       if(line_text = '', 0, len(fields))::INTEGER AS n_cells, len(names)::INTEGER AS n_expected, skipped, line_text
FROM file_rows WHERE problem IS NOT NULL
