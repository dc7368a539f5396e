WITH lines AS (
  SELECT table_name, snapshot_date, count(*) AS n_read, count(*) FILTER (invalid) AS n_invalid
  FROM file_rows GROUP BY ALL),
runs AS (
  SELECT table_name, snapshot_date, coalesce(n_read, 0) AS n_read, coalesce(n_invalid, 0) AS n_invalid,
         count(row_key) AS n_winners, count(row_key) FILTER (stored IS NULL) AS n_inserted,
         count(*) FILTER (stored <> fingerprint) AS n_updated, count(*) FILTER (stored = fingerprint) AS n_unchanged
  FROM (SELECT DISTINCT table_name, snapshot_date FROM feed_files JOIN declared USING (file_name))
  LEFT JOIN lines USING (table_name, snapshot_date) LEFT JOIN synced_file_rows USING (table_name, snapshot_date)
  GROUP BY ALL)
SELECT table_name, snapshot_date,
       if(snapshot_date = (SELECT min(snapshot_date) FROM runs), 'full', 'incremental') AS run_mode,
       n_read, n_invalid, n_read - n_invalid - n_winners AS n_superseded, n_inserted, n_updated, n_unchanged,
       sum(n_inserted) OVER (PARTITION BY table_name ORDER BY snapshot_date)::BIGINT AS n_stored
FROM runs
