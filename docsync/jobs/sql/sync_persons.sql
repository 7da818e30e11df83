-- uses: synced, film_records
SELECT id, label AS fullname, n_records, coalesce(place, 0) AS record_no,
    film_id, title, imdb_rating, role, batch_no
FROM synced LEFT JOIN film_records USING (index_name, id) WHERE index_name = 'person'
