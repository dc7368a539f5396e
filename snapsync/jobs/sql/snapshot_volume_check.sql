WITH keys AS (SELECT DISTINCT table_name, row_key, snapshot_date AS seen_on FROM feed_rows WHERE NOT keyless),
states AS (
  SELECT table_name, snapshot_date, row_key, bool_or(seen_on = snapshot_date) AS present,
         coalesce(bool_or(seen_on = previous_date), false) AS was_present, bool_or(seen_on < snapshot_date) AS known
  FROM calendar LEFT JOIN keys USING (table_name) GROUP BY ALL)
SELECT table_name, snapshot_date, count(*) FILTER (present) AS n_keys, count(*) FILTER (present AND NOT known) AS n_new,
       count(*) FILTER (present AND known AND NOT was_present) AS n_returned,
       count(*) FILTER (was_present AND NOT present) AS n_missing, count(*) FILTER (known AND NOT present) AS n_stale,
       n_missing * 10 > count(*) FILTER (was_present) AS suspect
FROM states GROUP BY table_name, snapshot_date
