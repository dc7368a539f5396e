WITH hits AS (
  SELECT query_id, doc_id, text, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, doc_id) AS place
  FROM cosines JOIN documents ON doc_id = vec_id WHERE text <> '' QUALIFY place <= 3),
joined AS (
  SELECT query_id, string_agg(doc_id, ',' ORDER BY place) AS doc_ids, string_agg(text, E'\n\n' ORDER BY place) AS whole
  FROM hits GROUP BY ALL)
SELECT query_id, doc_ids, left(whole, 4000) AS context, length(whole) > 4000 AS truncated FROM joined
