WITH named AS (
  SELECT nconst, primaryname, TRY_CAST(regexp_extract(birthyear, '^[0-9]{1,9}$') AS INTEGER) AS birth_year,
         trim(regexp_replace(lower(strip_accents(primaryname)), ' +', ' ', 'g'), ' ') AS folded
  FROM people)
SELECT nconst, primaryname, birth_year, min(nconst) OVER same AS group_nconst, count(*) OVER same AS group_size
FROM named WHERE folded <> '' AND birth_year IS NOT NULL
WINDOW same AS (PARTITION BY folded, birth_year)
QUALIFY group_size > 1
