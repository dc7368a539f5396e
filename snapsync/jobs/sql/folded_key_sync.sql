WITH winners AS (
  SELECT DISTINCT ON (snapshot_date, folded) *, lower(strip_accents(row_key)) AS folded
  FROM feed_rows WHERE table_name = 'title_ratings' AND NOT invalid ORDER BY line_id DESC),
writes AS (
  SELECT * FROM winners
  QUALIFY fingerprint IS DISTINCT FROM lag(fingerprint) OVER (PARTITION BY folded ORDER BY snapshot_date))
SELECT DISTINCT ON (folded)
       row_key AS tconst, nullif(raw[2], '\N') AS averagerating, nullif(raw[3], '\N') AS numvotes,
       snapshot_date AS written_on
FROM writes ORDER BY snapshot_date DESC
