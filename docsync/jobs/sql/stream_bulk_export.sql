-- uses: flat_movies
SELECT change_id, updated_at, id, title, imdb_rating, flat.n_actors
FROM flat_movies WHERE edition = 'given' AND NOT is_root
