SELECT line_id, snapshot_date, tconst, genres FROM title_basics WHERE genres NOT IN ('', '\N')
