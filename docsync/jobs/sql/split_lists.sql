SELECT row_id, field, (generate_subscripts(string_split(text, '|'), 1) - 1)::INT AS item,
    unnest(string_split(text, '|')) AS value
FROM (SELECT DISTINCT * FROM packed_films)
UNPIVOT (text FOR field IN (genre, actors_names, writers_names))
