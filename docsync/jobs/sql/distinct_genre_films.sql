-- uses: verdicts, film_records
SELECT id, n_records AS n_films, coalesce(place, 0) AS film_no, film_id, title, imdb_rating
FROM verdicts LEFT JOIN film_records USING (index_name, id) WHERE index_name = 'genre' AND is_root
