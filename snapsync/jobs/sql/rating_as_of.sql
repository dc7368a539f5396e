SELECT DISTINCT ON (request_id)
       request_id, term, w.snapshot_date, w.averagerating, w.numvotes,
       if(w.tconst IS NULL, NULL,
          [w.averagerating, w.numvotes] IS DISTINCT FROM [r.averagerating, r.numvotes]) AS changed_since
FROM requests
LEFT JOIN weekly_ratings w ON w.tconst = term AND w.snapshot_date::TIMESTAMP <= asked_at
LEFT JOIN ratings r ON r.tconst = term
WHERE by_column = 'tconst'
ORDER BY w.snapshot_date DESC
