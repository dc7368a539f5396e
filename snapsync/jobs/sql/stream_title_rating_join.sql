SELECT t.line_id AS title_line_id, r.line_id AS rating_line_id, tconst, snapshot_date, primarytitle, averagerating,
       numvotes, greatest(t.landed_at, r.landed_at) AS ready_at
FROM keyed_titles t JOIN keyed_ratings r USING (tconst, snapshot_date)
WHERE r.landed_at BETWEEN t.landed_at - INTERVAL 24 HOUR AND t.landed_at + INTERVAL 24 HOUR
