WITH attempts AS (
  SELECT table_name, snapshot_date, count(*) AS n_rows, count(*) FILTER (invalid) AS n_invalid,
         min(line_id) FILTER (invalid) AS first_invalid_line, NOT bool_or(invalid) AS accepted
  FROM feed_rows GROUP BY ALL),
stored AS (
  SELECT table_name, row_key, min(snapshot_date) AS since
  FROM feed_rows JOIN attempts USING (table_name, snapshot_date) WHERE accepted GROUP BY ALL)
SELECT *, (SELECT count(*) FROM stored s WHERE s.table_name = a.table_name AND since <= a.snapshot_date) AS n_stored
FROM attempts a
