SELECT DISTINCT ON (tconst) tconst, averagerating, numvotes FROM keyed_ratings ORDER BY landed_at DESC, line_id DESC
