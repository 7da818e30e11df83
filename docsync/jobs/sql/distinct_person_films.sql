-- uses: verdicts, film_records
SELECT id, n_records, coalesce(place, 0) AS record_no, film_id, title, imdb_rating, role
FROM verdicts LEFT JOIN film_records USING (index_name, id) WHERE index_name = 'person' AND is_root
