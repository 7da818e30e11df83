-- uses: flat_movies
SELECT flat.* FROM flat_movies WHERE edition = 'given' AND is_root
