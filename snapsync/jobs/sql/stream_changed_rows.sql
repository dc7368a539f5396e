WITH emitted AS (
  SELECT * FROM feed_rows WHERE table_name = 'name_basics' AND NOT keyless
  QUALIFY fingerprint IS DISTINCT FROM lag(fingerprint) OVER (PARTITION BY row_key ORDER BY landed_at, line_id))
SELECT line_id, row_key AS nconst, snapshot_date, if(row_number() OVER arrivals = 1, 'new', 'changed') AS change_class,
       row_number() OVER arrivals::INTEGER AS change_no
FROM emitted WINDOW arrivals AS (PARTITION BY row_key ORDER BY landed_at, line_id)
