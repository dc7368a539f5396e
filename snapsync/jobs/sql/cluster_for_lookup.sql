SELECT * EXCLUDE (line_id, snapshot_date, landed_at) FROM titles
