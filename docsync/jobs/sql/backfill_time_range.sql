-- uses: movies, fed_documents
FROM (
    SELECT id, title, description, imdb_rating, n_records, true AS backfilled
    FROM movies WHERE year(updated_at) = 2022
    UNION ALL
    SELECT id, label, description, imdb_rating, n_records, false
    FROM fed_documents WHERE index_name = 'movies'
) QUALIFY backfilled = max(backfilled) OVER (PARTITION BY id)
