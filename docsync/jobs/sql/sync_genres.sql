-- uses: synced, film_records
SELECT id, label AS name, description, n_records AS n_films, coalesce(place, 0) AS film_no,
    film_id, title, imdb_rating, batch_no
FROM synced LEFT JOIN film_records USING (index_name, id) WHERE index_name = 'genre'
