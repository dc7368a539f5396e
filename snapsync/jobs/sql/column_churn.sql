WITH winners AS (
  SELECT DISTINCT ON (table_name, snapshot_date, row_key) * FROM feed_rows WHERE NOT keyless ORDER BY line_id DESC),
compared AS (
  SELECT n.table_name, n.snapshot_date, o.filled AS older, n.filled AS newer
  FROM winners n JOIN calendar USING (table_name, snapshot_date)
  JOIN winners o ON o.table_name = n.table_name AND o.row_key = n.row_key AND o.snapshot_date = previous_date)
SELECT table_name, snapshot_date, lower(header) AS column_name, count(newer) AS n_compared,
       count(*) FILTER (older[i] = '' AND newer[i] <> '') AS n_filled,
       count(*) FILTER (older[i] <> '' AND newer[i] = '') AS n_cleared,
       count(*) FILTER (older[i] <> '' AND newer[i] <> '' AND older[i] <> newer[i]) AS n_altered
FROM (SELECT table_name, n_key, unnest(headers) AS header, generate_subscripts(headers, 1) AS i FROM declared)
JOIN calendar USING (table_name) LEFT JOIN compared USING (table_name, snapshot_date)
WHERE i > n_key AND previous_date IS NOT NULL
GROUP BY ALL
