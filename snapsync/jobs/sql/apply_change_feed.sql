WITH days AS (SELECT snapshot_date, previous_date FROM calendar WHERE table_name = 'title_crew'),
returns AS (
  SELECT tconst, count(*) FILTER (seen_before <> previous_date)::INTEGER AS n_revivals
  FROM (SELECT *, lag(snapshot_date) OVER (PARTITION BY tconst ORDER BY snapshot_date) AS seen_before
        FROM weekly_crews JOIN days USING (snapshot_date))
  GROUP BY ALL)
SELECT tconst, directors, writers, d.snapshot_date IS NOT NULL AS is_deleted, d.snapshot_date AS deleted_on, n_revivals
FROM crews c JOIN returns USING (tconst) LEFT JOIN days d ON d.previous_date = c.snapshot_date
