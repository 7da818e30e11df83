-- uses: flat_movies
SELECT flat.*, change_id, updated_at
FROM flat_movies WHERE edition = 'given' AND stamped AND NOT is_root
QUALIFY age = min(age) OVER (PARTITION BY id)
