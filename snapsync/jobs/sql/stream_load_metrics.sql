SELECT table_name, date_trunc('hour', landed_at) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (keyless) AS n_keyless,
       count(*) FILTER (landed_at::DATE - snapshot_date >= 7) AS n_late,
       max(landed_at::DATE - snapshot_date)::INTEGER AS max_lag_days
FROM feed_rows GROUP BY ALL
