WITH RECURSIVE edges AS (
  SELECT *, count(*) OVER (PARTITION BY nconst) AS n_titles, count(*) OVER (PARTITION BY tconst) AS n_people
  FROM casts),
flows AS (
  SELECT a.nconst AS sender, b.nconst, b.n_titles, sum(1 / a.n_titles / a.n_people) AS share
  FROM edges a JOIN edges b USING (tconst) GROUP BY ALL),
scores(step, nconst, n_titles, score) AS (
  SELECT DISTINCT 0, nconst, n_titles, 1::DOUBLE FROM edges
  UNION ALL
  SELECT step + 1, f.nconst, f.n_titles, 0.15 + 0.85 * sum(score * share)
  FROM scores s JOIN flows f ON sender = s.nconst WHERE step < 10 GROUP BY ALL)
SELECT nconst, n_titles, score FROM scores WHERE step = 10
