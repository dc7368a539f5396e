SELECT request_id, count(nconst) AS n_matches, min(nconst) AS first_nconst, arg_min(primaryname, nconst) AS first_name
FROM requests LEFT JOIN people ON lower(strip_accents(primaryname)) = lower(strip_accents(term))
WHERE by_column = 'primaryname' GROUP BY ALL
