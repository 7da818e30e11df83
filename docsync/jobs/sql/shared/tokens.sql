SELECT field, id, (generate_subscripts(found, 1) - 1)::INT AS pos, unnest(found) AS token,
    lower(unnest(found)) AS term
FROM (
    SELECT field, id, regexp_extract_all(text, '[\p{L}\p{N}]+(?:[''’.][\p{L}\p{N}]+)*') AS found
    FROM (
        SELECT 'filmwork.title' AS field, id, title AS text FROM filmwork
        UNION ALL SELECT 'filmwork.description', id, description FROM filmwork
        UNION ALL SELECT 'genre.name', id, name FROM genre
        UNION ALL SELECT 'person.full_name', id, full_name FROM person
    )
)
