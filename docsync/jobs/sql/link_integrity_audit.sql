WITH links AS (
    SELECT 'genre_filmwork' AS link_table, filmwork_id, genre_id AS child_id, 'actor' AS role,
        count(*) AS copies, genre_id IN (SELECT id FROM genre) AS has_child
    FROM genre_filmwork GROUP BY filmwork_id, genre_id
    UNION ALL
    SELECT 'person_filmwork', filmwork_id, person_id, role,
        count(*), person_id IN (SELECT id FROM person)
    FROM person_filmwork GROUP BY filmwork_id, person_id, role
), findings AS (
    SELECT link_table, filmwork_id, copies, unnest([
        CASE WHEN filmwork_id IS NULL THEN 'null_film' END,
        CASE WHEN child_id IS NULL THEN 'null_child' END,
        CASE WHEN filmwork_id IS NOT NULL AND id IS NULL THEN 'unknown_film' END,
        CASE WHEN NOT has_child THEN 'unknown_child' END,
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN role IS NULL THEN 'null_role' END,
        CASE WHEN role NOT IN ('actor', 'writer', 'director') THEN 'other_role' END]) AS problem
    FROM links LEFT JOIN filmwork ON id = filmwork_id
)
SELECT link_table, problem, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct,
    count(DISTINCT filmwork_id) AS n_films
FROM findings WHERE problem IS NOT NULL GROUP BY ALL
