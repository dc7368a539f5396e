WITH listed AS (
  SELECT tconst, token AS nconst FROM crews JOIN list_tokens USING (line_id) WHERE column_name = 'directors'),
credited AS (SELECT tconst, nconst FROM credits WHERE category = 'director' AND nconst IS NOT NULL),
mismatches AS (
  SELECT *, 'crew' AS found_in FROM (FROM listed EXCEPT FROM credited)
  UNION ALL SELECT *, 'principals' FROM (FROM credited EXCEPT FROM listed))
SELECT *, EXISTS (FROM credits c WHERE c.tconst = m.tconst AND c.nconst = m.nconst
                                   AND category IS DISTINCT FROM 'director') AS has_other_credit
FROM mismatches m WHERE tconst IN (SELECT tconst FROM crews) AND tconst IN (SELECT tconst FROM credits)
