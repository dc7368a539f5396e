WITH typed AS (
  SELECT *, CASE isadult WHEN '1' THEN true WHEN '0' THEN false END AS is_adult,
         TRY_CAST(regexp_extract(startyear, '^[0-9]{1,9}$') AS INTEGER) AS start_year,
         TRY_CAST(regexp_extract(endyear, '^[0-9]{1,9}$') AS INTEGER) AS end_year,
         TRY_CAST(regexp_extract(runtimeminutes, '^[0-9]{1,9}$') AS INTEGER) AS runtime_minutes
  FROM titles)
SELECT tconst, titletype, primarytitle, is_adult, start_year, end_year, runtime_minutes,
       nullif(concat_ws(',', if(isadult IS NOT NULL AND is_adult IS NULL, 'isadult', NULL),
                             if(startyear IS NOT NULL AND start_year IS NULL, 'startyear', NULL),
                             if(endyear IS NOT NULL AND end_year IS NULL, 'endyear', NULL),
                             if(runtimeminutes IS NOT NULL AND runtime_minutes IS NULL, 'runtimeminutes', NULL)),
              '') AS bad_columns,
       (end_year < start_year) IS TRUE AS ends_before_start
FROM typed
