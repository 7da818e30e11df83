SELECT row_id, field, item, split_part(pair, ',', 1) AS person_id,
    CASE WHEN contains(pair, ',') THEN pair[strpos(pair, ',') + 1:] END AS name
FROM (
    SELECT row_id, field, (generate_subscripts(string_split(text, '|'), 1) - 1)::INT AS item,
        unnest(string_split(text, '|')) AS pair
    FROM (SELECT DISTINCT * FROM packed_films) UNPIVOT (text FOR field IN (actors, writers))
    WHERE text <> ''
)
