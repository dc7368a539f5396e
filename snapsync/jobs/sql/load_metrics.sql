WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, snapshot_date ORDER BY line_id) AS row_no FROM raw_rows)
SELECT table_name, snapshot_date, ((row_no - 1) // 150000 + 1)::INTEGER AS chunk_no, count(*) AS n_rows,
       max(row_no) AS running_total, max(max(row_no)) OVER (PARTITION BY table_name, snapshot_date) AS snapshot_total,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM numbered GROUP BY table_name, snapshot_date, chunk_no
