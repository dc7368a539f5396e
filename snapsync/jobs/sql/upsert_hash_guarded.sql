WITH sides AS (
  SELECT DISTINCT ON (is_newest, row_key) *, snapshot_date = (SELECT max(snapshot_date) FROM title_episode) AS is_newest
  FROM feed_rows WHERE table_name = 'title_episode' AND NOT keyless
  ORDER BY snapshot_date DESC, line_id DESC),
writes AS (
  SELECT * FROM sides
  QUALIFY fingerprint IS DISTINCT FROM lag(fingerprint) OVER (PARTITION BY row_key ORDER BY snapshot_date))
SELECT DISTINCT ON (row_key)
       row_key AS tconst, nullif(raw[2], '\N') AS parenttconst, nullif(raw[3], '\N') AS seasonnumber,
       nullif(raw[4], '\N') AS episodenumber, snapshot_date AS written_on
FROM writes ORDER BY snapshot_date DESC
