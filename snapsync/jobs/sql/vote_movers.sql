WITH typed AS (
  SELECT snapshot_date, tconst, TRY_CAST(regexp_extract(numvotes, '^[0-9]{1,9}$') AS BIGINT) AS votes,
         TRY_CAST(regexp_extract(averagerating, '^[0-9]{1,2}\.[0-9]$') AS DOUBLE) AS rating
  FROM weekly_ratings)
SELECT n.snapshot_date,
       row_number() OVER (PARTITION BY n.snapshot_date ORDER BY n.votes - o.votes DESC, n.tconst)::INTEGER AS place,
       n.tconst, n.votes, n.votes - o.votes AS gain, o.rating AS old_rating, n.rating AS new_rating
FROM typed n JOIN calendar USING (snapshot_date) JOIN typed o ON o.tconst = n.tconst AND o.snapshot_date = previous_date
WHERE table_name = 'title_ratings' AND n.votes > o.votes
QUALIFY place <= 100
