WITH cells AS (
  SELECT table_name, line_id, lower(unnest(headers)) AS column_name, snapshot_date, unnest(filled) AS cell,
         unnest(widths) AS width, generate_subscripts(headers, 1) <= n_key AS is_key
  FROM feed_rows)
SELECT table_name, line_id, column_name, 'too_wide' AS violation, snapshot_date, length(cell)::INTEGER AS n_chars
FROM cells WHERE length(cell) > width
UNION ALL
SELECT table_name, line_id, column_name, 'null_key', snapshot_date, NULL FROM cells WHERE is_key AND cell = ''
UNION ALL
SELECT table_name, line_id, headers[1], 'repeated_key', snapshot_date, NULL FROM feed_rows WHERE NOT keyless
QUALIFY line_id < max(line_id) OVER (PARTITION BY table_name, snapshot_date, row_key)
