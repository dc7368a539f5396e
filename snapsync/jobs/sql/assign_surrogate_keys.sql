SELECT job, row_number() OVER (ORDER BY min(snapshot_date), job) AS job_id, min(snapshot_date) AS added_on
FROM title_principals WHERE job NOT IN ('', '\N') GROUP BY job
