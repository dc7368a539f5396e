WITH RECURSIVE links AS (SELECT DISTINCT a.nconst, b.nconst AS other FROM casts a JOIN casts b USING (tconst)),
reached(nconst, distance, via_nconst) USING KEY (nconst) AS (
  (SELECT nconst, 0, NULL::VARCHAR FROM casts GROUP BY nconst ORDER BY count(*) DESC, nconst LIMIT 1)
  UNION ALL
  SELECT other, min(distance) + 1, min(nconst) FROM reached JOIN links USING (nconst)
  WHERE other NOT IN (SELECT nconst FROM recurring.reached) GROUP BY other)
SELECT nconst, distance, via_nconst FROM (SELECT DISTINCT nconst FROM casts) LEFT JOIN reached USING (nconst)
