SELECT DISTINCT ON (nconst)
       nconst, nullif(COLUMNS(* EXCLUDE (line_id, snapshot_date, landed_at, nconst)), '\N') AS '\0',
       snapshot_date AS added_on
FROM name_basics WHERE nconst NOT IN ('', '\N')
ORDER BY snapshot_date, line_id
