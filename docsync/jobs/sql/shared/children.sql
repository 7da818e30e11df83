-- The nested records of all valid documents.
-- uses: movies, verdicts, film_records
SELECT index_name, path, id, (place - 1)::INT AS item, p.id AS child_id, p.name AS label,
    NULL::DOUBLE AS imdb_rating, NULL::VARCHAR AS role
FROM (
    SELECT index_name, 'actors' AS path, id, unnest(actors) AS p,
        generate_subscripts(actors, 1) AS place
    FROM movies
    UNION ALL
    SELECT index_name, 'writers', id, unnest(writers), generate_subscripts(writers, 1) FROM movies
)
UNION ALL
SELECT index_name, 'film_ids', id, (place - 1)::INT, film_id, title, imdb_rating, role
FROM verdicts JOIN film_records USING (index_name, id) WHERE is_root AND valid
