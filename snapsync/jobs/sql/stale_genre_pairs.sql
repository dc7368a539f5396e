WITH newest AS (SELECT max(snapshot_date) AS day FROM title_basics)
SELECT tconst, token AS genre_name, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       if(tconst IN (SELECT tconst FROM weekly_titles WHERE snapshot_date = (FROM newest)),
          'list_changed', 'title_absent') AS reason
FROM weekly_titles JOIN genre_tokens USING (line_id)
GROUP BY tconst, token HAVING last_seen < (FROM newest)
