-- uses: movie_builds
SELECT id, title, list_aggregate(genre, 'string_agg', '|') AS genre
FROM movie_builds WHERE edition = 'given' AND is_root
