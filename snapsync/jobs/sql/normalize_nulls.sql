SELECT line_id, snapshot_date, nullif(COLUMNS(* EXCLUDE (line_id, snapshot_date, landed_at)), '\N') AS '\0'
FROM name_basics
