-- uses: movies, children
SELECT index_name, 'imdb_rating' AS field, id, 0 AS item, imdb_rating::FLOAT AS value FROM movies
UNION ALL
SELECT index_name, 'film_ids.imdb_rating', id, item, imdb_rating::FLOAT
FROM children WHERE imdb_rating IS NOT NULL
