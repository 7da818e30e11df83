-- uses: movies
SELECT genre, rating_band, count(*) AS n_documents, avg(imdb_rating) AS mean_rating,
    len(list_distinct(flatten(list([p.id FOR p IN actors])))) AS n_actors,
    first(id ORDER BY imdb_rating DESC, id) AS top_id
FROM (
    SELECT id, imdb_rating, actors, unnest(list_distinct(genre)) AS genre,
        CASE WHEN imdb_rating BETWEEN 0 AND 10 THEN floor(imdb_rating)::INT ELSE -1 END
            AS rating_band
    FROM movies
) GROUP BY genre, rating_band
