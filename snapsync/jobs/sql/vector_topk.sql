SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, vec_id)::INTEGER AS place, vec_id,
       cosine
FROM cosines QUALIFY place <= 10
