WITH keys AS (
  SELECT max(line_id) AS line_id, count(*) AS n_lines, count(DISTINCT filled) AS n_variants
  FROM feed_rows WHERE table_name = 'title_principals' AND NOT keyless GROUP BY snapshot_date, row_key)
SELECT snapshot_date, tconst, ordering, nullif(nconst, '\N') AS nconst, nullif(category, '\N') AS category,
       nullif(job, '\N') AS job, nullif(characters, '\N') AS characters, line_id, n_lines, n_variants
FROM title_principals JOIN keys USING (line_id)
