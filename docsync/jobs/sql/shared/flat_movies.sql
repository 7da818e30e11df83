-- The valid builds, with their flat form in the struct "flat".
-- uses: movie_builds
SELECT *, {
    id: id, imdb_rating: imdb_rating, genre: array_to_string(genre, '|'), title: title,
    description: description, director: director,
    actors_names: list_aggregate(actors_names, 'string_agg', '|'),
    writers_names: list_aggregate(writers_names, 'string_agg', '|'),
    actors: list_aggregate([p.id || ':' || p.name FOR p IN actors], 'string_agg', '|'),
    writers: list_aggregate([p.id || ':' || p.name FOR p IN writers], 'string_agg', '|'),
    n_genres: len(genre), n_actors: coalesce(len(actors), 0), n_writers: coalesce(len(writers), 0)
} AS flat
FROM movie_builds WHERE valid
