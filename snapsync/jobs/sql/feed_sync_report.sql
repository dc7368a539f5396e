SELECT table_name, r.snapshot_date,
       if(r.snapshot_date = (SELECT min(snapshot_date) FROM calendar), 'full', 'incremental') AS run_mode,
       count(*) AS n_read,
       count(*) FILTER (r.invalid) AS n_invalid,
       count(*) FILTER (NOT r.invalid AND w.written IS NULL) AS n_superseded,
       count(*) FILTER (w.written AND w.stored IS NULL) AS n_inserted,
       count(*) FILTER (w.written AND w.stored IS NOT NULL) AS n_updated,
       count(*) FILTER (NOT w.written) AS n_unchanged,
       sum(n_inserted) OVER (PARTITION BY table_name ORDER BY r.snapshot_date)::BIGINT AS n_stored
FROM feed_rows r LEFT JOIN synced_rows w USING (table_name, line_id)
GROUP BY table_name, r.snapshot_date
