WITH openers AS (
  SELECT w.* FROM weekly_titles w JOIN feed_rows USING (line_id) WHERE table_name = 'title_basics'
  QUALIFY fingerprint IS DISTINCT FROM lag(fingerprint) OVER (PARTITION BY tconst ORDER BY w.snapshot_date))
SELECT * EXCLUDE (line_id, snapshot_date, landed_at), row_number() OVER life::INTEGER AS version_no,
       snapshot_date AS valid_from, lead(snapshot_date) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM openers WINDOW life AS (PARTITION BY tconst ORDER BY snapshot_date)
