WITH steps AS (
  SELECT snapshot_date, previous_date
  FROM calendar WHERE table_name = 'title_principals' AND previous_date IS NOT NULL),
older AS (
  SELECT w.* REPLACE (s.snapshot_date AS snapshot_date)
  FROM weekly_credits w JOIN steps s ON w.snapshot_date = previous_date),
newer AS (SELECT w.* FROM weekly_credits w JOIN steps USING (snapshot_date))
SELECT snapshot_date, tconst, ordering,
       CASE WHEN o.line_id IS NULL THEN 'insert' WHEN n.line_id IS NULL THEN 'delete' ELSE 'update' END AS operation,
       o.nconst AS old_nconst, o.category AS old_category, o.job AS old_job, o.characters AS old_characters,
       n.nconst AS new_nconst, n.category AS new_category, n.job AS new_job, n.characters AS new_characters
FROM older o FULL JOIN newer n USING (snapshot_date, tconst, ordering)
WHERE operation <> 'update'
   OR [o.nconst, o.category, o.job, o.characters] IS DISTINCT FROM [n.nconst, n.category, n.job, n.characters]
