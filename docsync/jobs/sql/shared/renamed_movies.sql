-- The valid movies that embed a renamed or new person or genre.
-- uses: versions, roots, flat_movies
WITH renamed AS (
    SELECT index_name, id, label FROM versions WHERE age = 1
    EXCEPT SELECT index_name, id, label FROM roots
)
SELECT * FROM flat_movies
WHERE edition = 'newest' AND is_root AND id IN (
    SELECT filmwork_id
    FROM genre_filmwork JOIN renamed r ON r.index_name = 'genre' AND r.id = genre_id
    UNION
    SELECT filmwork_id
    FROM person_filmwork JOIN renamed r ON r.index_name = 'person' AND r.id = person_id
    WHERE role IN ('actor', 'writer', 'director'))
