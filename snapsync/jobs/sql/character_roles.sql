WITH cells AS (
  SELECT *, CASE WHEN json_valid(characters) AND NOT regexp_matches(characters, ',\s*\]\s*$')
                 THEN json_type(characters) = 'ARRAY'
                      AND list_has_all(['VARCHAR', 'NULL'], json_type(characters, '$[*]'))
                 ELSE false END AS parsed
  FROM credits WHERE characters IS NOT NULL)
SELECT tconst, ordering, if(parsed, place, 0)::INTEGER AS list_position, nconst, character_name, parsed
FROM cells, unnest(CASE WHEN parsed THEN json_extract_string(characters, '$[*]') ELSE [characters] END)
            WITH ORDINALITY AS roles(character_name, place)
WHERE character_name <> ''
