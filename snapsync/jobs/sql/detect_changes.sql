WITH followed AS (
  SELECT tconst, line_id, w.snapshot_date, fingerprint,
         lag(fingerprint) OVER (PARTITION BY tconst ORDER BY w.snapshot_date) AS stored
  FROM weekly_titles w JOIN feed_rows USING (line_id) WHERE table_name = 'title_basics')
SELECT tconst, line_id,
       CASE WHEN stored IS NULL THEN 'new' WHEN stored <> fingerprint THEN 'changed'
            ELSE 'unchanged' END AS change_class
FROM followed WHERE snapshot_date = (SELECT max(snapshot_date) FROM title_basics)
