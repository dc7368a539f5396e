WITH cells AS (
  SELECT table_name, snapshot_date, lower(unnest(headers)) AS column_name, unnest(raw) AS cell FROM feed_rows),
counted AS (
  SELECT *, nullif(nullif(cell, '\N'), '') AS value,
         count(*) OVER (PARTITION BY table_name, snapshot_date, column_name, cell) AS copies
  FROM cells)
SELECT table_name, snapshot_date, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(*) FILTER (cell = '\N') AS n_marker, count(*) FILTER (cell = '') AS n_empty,
       count(DISTINCT value) AS n_distinct, min(length(value))::INTEGER AS min_chars,
       max(length(value))::INTEGER AS max_chars, any_value(value ORDER BY copies DESC, value) AS top_value
FROM counted GROUP BY ALL
