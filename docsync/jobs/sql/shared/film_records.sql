-- The film_ids lists of genres and people, whether or not the parent exists.
SELECT index_name, links.id, film_id, title, rating AS imdb_rating, role,
    row_number() OVER (PARTITION BY index_name, links.id ORDER BY film_id, role NULLS FIRST)
        AS place
FROM (
    SELECT 'genre' AS index_name, genre_id AS id, filmwork_id AS film_id, NULL AS role
    FROM genre_filmwork
    UNION SELECT 'person', person_id, filmwork_id, role FROM person_filmwork
) links JOIN filmwork ON filmwork.id = film_id
