SELECT DISTINCT token FROM genre_tokens
