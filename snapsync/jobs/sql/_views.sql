WITH
-- Each table's file name, number of leading key columns, header names and widths.
declared(table_name, file_name, n_key, headers, widths) AS (VALUES
  ('name_basics', 'name.basics.tsv.gz', 1,
   ['nconst', 'primaryName', 'birthYear', 'deathYear', 'primaryProfession', 'knownForTitles'],
   [12, 255, 10, 10, 255, NULL]),
  ('title_basics', 'title.basics.tsv.gz', 1,
   ['tconst', 'titleType', 'primaryTitle', 'originalTitle', 'isAdult', 'startYear', 'endYear',
    'runtimeMinutes', 'genres'],
   [12, 32, 1024, 1024, 4, 10, 10, 10, 255]),
  ('title_crew', 'title.crew.tsv.gz', 1, ['tconst', 'directors', 'writers'], [12, NULL, NULL]),
  ('title_episode', 'title.episode.tsv.gz', 1,
   ['tconst', 'parentTconst', 'seasonNumber', 'episodeNumber'], [12, 12, 10, 10]),
  ('title_principals', 'title.principals.tsv.gz', 2,
   ['tconst', 'ordering', 'nconst', 'category', 'job', 'characters'], [12, 10, 12, 64, NULL, NULL]),
  ('title_ratings', 'title.ratings.tsv.gz', 1, ['tconst', 'averageRating', 'numVotes'], [12, 8, 16])),

-- All archived rows of the six tables, with their cells as a list.
raw_rows(table_name, line_id, snapshot_date, landed_at, raw) AS (
  SELECT 'name_basics', line_id, snapshot_date, landed_at,
         [nconst, primaryname, birthyear, deathyear, primaryprofession, knownfortitles] FROM name_basics
  UNION ALL
  SELECT 'title_basics', line_id, snapshot_date, landed_at,
         [tconst, titletype, primarytitle, originaltitle, isadult, startyear, endyear, runtimeminutes, genres]
  FROM title_basics
  UNION ALL
  SELECT 'title_crew', line_id, snapshot_date, landed_at, [tconst, directors, writers] FROM title_crew
  UNION ALL
  SELECT 'title_episode', line_id, snapshot_date, landed_at,
         [tconst, parenttconst, seasonnumber, episodenumber] FROM title_episode
  UNION ALL
  SELECT 'title_principals', line_id, snapshot_date, landed_at,
         [tconst, ordering, nconst, category, job, characters] FROM title_principals
  UNION ALL
  SELECT 'title_ratings', line_id, snapshot_date, landed_at, [tconst, averagerating, numvotes] FROM title_ratings),
feed_rows AS (
  SELECT *, [coalesce(nullif(cell, '\N'), '') FOR cell IN raw] AS filled,
         array_to_string(filled[:n_key], chr(9)) AS row_key,
         array_to_string(filled, chr(31)) AS fingerprint,
         list_contains(filled[:n_key], '') AS keyless,
         keyless OR len([1 FOR cell, i IN filled IF length(cell) > widths[i]]) > 0 AS invalid
  FROM raw_rows JOIN declared USING (table_name)),
calendar AS (
  SELECT *, lag(snapshot_date) OVER (PARTITION BY table_name ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT table_name, snapshot_date FROM raw_rows)),
-- The valid row that wins each snapshot and key, and what a hash-guarded sync does with it.
synced_rows AS (
  SELECT *, lag(fingerprint) OVER (PARTITION BY table_name, row_key ORDER BY snapshot_date) AS stored,
         stored IS DISTINCT FROM fingerprint AS written
  FROM (SELECT * FROM feed_rows WHERE NOT invalid
        QUALIFY line_id = max(line_id) OVER (PARTITION BY table_name, snapshot_date, row_key))),

-- The lines of all files, numbered and with their header.
file_lines AS (
  SELECT snapshot_date, folder, file_name, row_number() OVER file AS line_no, line AS line_text,
         first_value(line) OVER file AS header
  FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM feed_lines)
  WINDOW file AS (PARTITION BY snapshot_date, folder, file_name ORDER BY line_id)),
feed_files AS (
  SELECT snapshot_date, folder, file_name, string_split(min(header), chr(9)) AS names, count(*) - 1 AS n_lines
  FROM file_lines GROUP BY ALL),
-- The data lines of declared files, split by their header.
file_rows AS (
  SELECT *, [fields[list_position(names, name)] FOR name IN headers] AS raw,
         [nullif(cell, '\N') FOR cell IN raw] AS cells,
         [coalesce(cell, '') FOR cell IN cells] AS filled,
         array_to_string(filled[:n_key], chr(9)) AS row_key,
         array_to_string(filled, chr(31)) AS fingerprint,
         line_text = '' OR len(fields) > len(names) AS skipped,
         skipped OR list_contains(filled[:n_key], '')
           OR len([1 FOR cell, i IN filled IF length(cell) > widths[i]]) > 0 AS invalid
  FROM (SELECT *, string_split(line_text, chr(9)) AS fields, string_split(header, chr(9)) AS names FROM file_lines)
  JOIN declared USING (file_name)
  WHERE line_no > 1),
synced_file_rows AS (
  SELECT *, lag(fingerprint) OVER (PARTITION BY table_name, row_key ORDER BY snapshot_date) AS stored,
         stored IS DISTINCT FROM fingerprint AS written,
         array_to_string([coalesce(cell, '\N') FOR cell IN cells], chr(9)) AS row_text
  FROM (SELECT * FROM file_rows WHERE NOT invalid
        QUALIFY row_number() OVER (PARTITION BY table_name, snapshot_date, row_key
                                   ORDER BY folder DESC, line_no DESC) = 1)),
synced_file_genres AS (
  SELECT table_name, snapshot_date, row_key, trim(entry, ' ') AS token
  FROM synced_file_rows, unnest(string_split(replace(cells[9], '\N', ''), ',')[:3]) AS entries(entry)
  WHERE table_name = 'title_basics' AND length(token) BETWEEN 1 AND 64),

-- Rows with a key, blank cells as null; the last line per snapshot and key; and the newest row per key.
keyed_people AS (
  SELECT line_id, snapshot_date, landed_at,
         nullif(nullif(COLUMNS(* EXCLUDE (line_id, snapshot_date, landed_at)), '\N'), '') AS '\0'
  FROM name_basics WHERE name_basics.nconst NOT IN ('', '\N')),
keyed_titles AS (
  SELECT line_id, snapshot_date, landed_at,
         nullif(nullif(COLUMNS(* EXCLUDE (line_id, snapshot_date, landed_at)), '\N'), '') AS '\0'
  FROM title_basics WHERE title_basics.tconst NOT IN ('', '\N')),
keyed_crews AS (
  SELECT line_id, snapshot_date, landed_at,
         nullif(nullif(COLUMNS(* EXCLUDE (line_id, snapshot_date, landed_at)), '\N'), '') AS '\0'
  FROM title_crew WHERE title_crew.tconst NOT IN ('', '\N')),
keyed_episodes AS (
  SELECT line_id, snapshot_date, landed_at,
         nullif(nullif(COLUMNS(* EXCLUDE (line_id, snapshot_date, landed_at)), '\N'), '') AS '\0'
  FROM title_episode WHERE title_episode.tconst NOT IN ('', '\N')),
keyed_credits AS (
  SELECT line_id, snapshot_date, landed_at,
         nullif(nullif(COLUMNS(* EXCLUDE (line_id, snapshot_date, landed_at)), '\N'), '') AS '\0'
  FROM title_principals p WHERE p.tconst NOT IN ('', '\N') AND p.ordering NOT IN ('', '\N')),
keyed_ratings AS (
  SELECT line_id, snapshot_date, landed_at,
         nullif(nullif(COLUMNS(* EXCLUDE (line_id, snapshot_date, landed_at)), '\N'), '') AS '\0'
  FROM title_ratings WHERE title_ratings.tconst NOT IN ('', '\N')),

weekly_titles AS (SELECT DISTINCT ON (snapshot_date, tconst) * FROM keyed_titles ORDER BY line_id DESC),
weekly_crews AS (SELECT DISTINCT ON (snapshot_date, tconst) * FROM keyed_crews ORDER BY line_id DESC),
weekly_credits AS (SELECT DISTINCT ON (snapshot_date, tconst, ordering) * FROM keyed_credits ORDER BY line_id DESC),
weekly_ratings AS (SELECT DISTINCT ON (snapshot_date, tconst) * FROM keyed_ratings ORDER BY line_id DESC),

people AS (SELECT DISTINCT ON (nconst) * FROM keyed_people ORDER BY snapshot_date DESC, line_id DESC),
titles AS (SELECT DISTINCT ON (tconst) * FROM keyed_titles ORDER BY snapshot_date DESC, line_id DESC),
crews AS (SELECT DISTINCT ON (tconst) * FROM keyed_crews ORDER BY snapshot_date DESC, line_id DESC),
episodes AS (SELECT DISTINCT ON (tconst) * FROM keyed_episodes ORDER BY snapshot_date DESC, line_id DESC),
credits AS (SELECT DISTINCT ON (tconst, ordering) * FROM keyed_credits ORDER BY snapshot_date DESC, line_id DESC),
ratings AS (
  SELECT DISTINCT ON (tconst) *,
         TRY_CAST(regexp_extract(averagerating, '^[0-9]{1,2}\.[0-9]$') AS DOUBLE) AS rating,
         TRY_CAST(regexp_extract(numvotes, '^[0-9]{1,9}$') AS BIGINT) AS votes
  FROM keyed_ratings ORDER BY snapshot_date DESC, line_id DESC),
casts AS (SELECT DISTINCT tconst, nconst FROM credits WHERE nconst IS NOT NULL),

-- The non-empty entries of the list cells of every archived row.
list_entries AS (
  SELECT column_name, line_id, place::INTEGER AS list_position, trim(entry, ' ') AS token
  FROM (SELECT 'genres' AS column_name, line_id, genres AS cell FROM title_basics
        UNION ALL SELECT 'primaryprofession', line_id, primaryprofession FROM name_basics
        UNION ALL SELECT 'knownfortitles', line_id, knownfortitles FROM name_basics
        UNION ALL SELECT 'directors', line_id, directors FROM title_crew
        UNION ALL SELECT 'writers', line_id, writers FROM title_crew),
       unnest(string_split(replace(cell, '\N', ''), ',')) WITH ORDINALITY AS entries(entry, place)
  WHERE token <> ''),
list_tokens AS (SELECT column_name, line_id, token, min(list_position) AS list_position FROM list_entries GROUP BY ALL),
genre_tokens AS (
  SELECT line_id, token, list_position FROM list_tokens WHERE column_name = 'genres' AND list_position <= 3),

requests AS (SELECT DISTINCT * FROM lookup_requests),

-- The cosine of every usable search vector with every usable stored vector.
usable_vectors AS (
  SELECT side, id, embedding::DOUBLE[] AS vector
  FROM (SELECT 'query' AS side, query_id AS id, embedding FROM query_vectors
        UNION ALL SELECT 'stored', vec_id, embedding FROM embeddings)
  WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
    AND len([x FOR x IN embedding IF x <> 0]) > 0),
cosines AS (
  SELECT q.id AS query_id, s.id AS vec_id, list_cosine_similarity(q.vector, s.vector) AS cosine
  FROM usable_vectors q JOIN usable_vectors s ON q.side = 'query' AND s.side = 'stored')
