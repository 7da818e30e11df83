-- uses: verdicts, film_records
SELECT id, label AS fullname, n_records, coalesce(place, 0) AS record_no,
    film_id, title, imdb_rating, role, change_id
FROM (
    FROM verdicts WHERE index_name = 'person' AND stamped AND valid AND NOT is_root
    QUALIFY age = min(age) OVER (PARTITION BY id)
) LEFT JOIN film_records USING (index_name, id)
