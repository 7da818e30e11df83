-- Every version with its validity and its number of nested records.
-- uses: versions, movie_builds, film_records
SELECT index_name, id, label, description, updated_at, batch_no, change_id, is_root, stamped, age,
    valid, n_records
FROM movie_builds WHERE edition = 'given'
UNION ALL
SELECT index_name, id, label, description, updated_at, batch_no, change_id, is_root, stamped, age,
    label IS NOT NULL AND coalesce(sound, true), coalesce(n_records, 0)
FROM versions LEFT JOIN (
    SELECT index_name, id, count(*) AS n_records,
        bool_and(title IS NOT NULL AND (index_name = 'genre' OR role IS NOT NULL)) AS sound
    FROM film_records GROUP BY ALL
) USING (index_name, id)
WHERE index_name <> 'movies'
