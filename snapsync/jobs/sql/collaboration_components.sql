WITH RECURSIVE links AS (SELECT DISTINCT a.nconst, b.nconst AS other FROM casts a JOIN casts b USING (tconst)),
labels(nconst, component) USING KEY (nconst) AS (
  SELECT DISTINCT nconst, nconst FROM casts
  UNION ALL
  SELECT other, min(l.component) FROM labels l JOIN links USING (nconst) JOIN recurring.labels o ON o.nconst = other
  WHERE l.component < o.component GROUP BY other),
sizes AS (
  SELECT component, count(DISTINCT nconst) AS n_people, count(DISTINCT tconst) AS n_titles
  FROM labels JOIN casts USING (nconst) GROUP BY ALL)
SELECT nconst, component, n_people, n_titles FROM labels JOIN sizes USING (component)
