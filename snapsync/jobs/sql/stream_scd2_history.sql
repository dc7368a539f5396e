WITH openers AS (
  SELECT * FROM weekly_ratings
  QUALIFY [averagerating, numvotes] IS DISTINCT FROM
          lag([averagerating, numvotes]) OVER (PARTITION BY tconst ORDER BY snapshot_date))
SELECT tconst, averagerating, numvotes, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY tconst ORDER BY snapshot_date) AS valid_to, valid_to IS NULL AS is_current
FROM openers
