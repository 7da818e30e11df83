-- Every distinct version of every root row. Root rows are cycle 0 and have no change id.
WITH found AS (
    SELECT 'movies' AS index_name, 0 AS batch_no, * RENAME (title AS label) FROM filmwork
    UNION BY NAME SELECT 'genre' AS index_name, 0 AS batch_no, * RENAME (name AS label) FROM genre
    UNION BY NAME
    SELECT 'person' AS index_name, 0 AS batch_no, * RENAME (full_name AS label) FROM person
    UNION BY NAME SELECT 'movies' AS index_name, * RENAME (title AS label) FROM filmwork_changes
    UNION BY NAME SELECT 'genre' AS index_name, * RENAME (name AS label) FROM genre_changes
    UNION BY NAME SELECT 'person' AS index_name, * RENAME (full_name AS label) FROM person_changes
)
SELECT *,
    change_id IS NULL AS is_root,
    coalesce(updated_at > TIMESTAMP '1970-01-01', false) AS stamped,
    row_number() OVER (
        PARTITION BY index_name, id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST
    ) AS age
FROM found
