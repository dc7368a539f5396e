WITH landed AS (
  SELECT table_name, row_key, snapshot_date, line_id, date_trunc('week', landed_at)::DATE AS week,
         array_to_string([coalesce(nullif(cell, ''), '\N') FOR cell IN filled], chr(9)) AS row_text
  FROM feed_rows WHERE NOT invalid),
-- What each key holds after each run in which it has rows.
held AS (
  SELECT table_name, row_key, week, list(snapshot_date) AS dates,
         max(max({'day': snapshot_date, 'line': line_id, 'cells': row_text})) OVER runs AS winner
  FROM landed GROUP BY table_name, row_key, week WINDOW runs AS (PARTITION BY table_name, row_key ORDER BY week)),
compared AS (SELECT *, lag(winner) OVER (PARTITION BY table_name, row_key ORDER BY week) AS earlier FROM held)
SELECT table_name, row_key, arg_max(winner.cells, week) AS row_text,
       (count(*) FILTER (winner.cells IS DISTINCT FROM earlier.cells))::INTEGER AS n_writes,
       max(week) FILTER (winner.cells IS DISTINCT FROM earlier.cells) AS written_week,
       sum(len([1 FOR dated IN dates IF dated < earlier.day]))::BIGINT AS n_outdated
FROM compared GROUP BY table_name, row_key
