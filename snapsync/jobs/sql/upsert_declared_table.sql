WITH cleaned AS (
  SELECT user_id, event_type, nullif(nullif(props, '\N'), '') AS props, ts::DATE AS day, ts, event_id
  FROM events WHERE user_id IS NOT NULL AND event_type NOT IN ('', '\N') AND ts IS NOT NULL),
winners AS (
  SELECT DISTINCT ON (user_id, event_type, day) * FROM cleaned ORDER BY ts DESC, event_id DESC, props DESC NULLS LAST),
writes AS (
  SELECT * FROM winners WINDOW days AS (PARTITION BY user_id, event_type ORDER BY day)
  QUALIFY row_number() OVER days = 1 OR props IS DISTINCT FROM lag(props) OVER days)
SELECT user_id, event_type, last(props ORDER BY day) AS props, min(day) AS inserted_on, max(day) AS written_on,
       count(*) AS n_writes
FROM writes GROUP BY ALL
