WITH unpacked AS (
    SELECT DISTINCT row_id, id, imdb_rating, [title] AS title, [director] AS director,
        string_split(genre, '|') AS genre,
        CASE WHEN actors <> '' THEN string_split(actors_names, '|') END AS actors_names,
        CASE WHEN writers <> '' THEN string_split(writers_names, '|') END AS writers_names,
        string_split(nullif(actors, ''), '|') AS actors,
        string_split(nullif(writers, ''), '|') AS writers
    FROM packed_films
    WHERE id IS NOT NULL AND imdb_rating IS NOT NULL AND genre IS NOT NULL AND title IS NOT NULL
), winners AS (
    FROM unpacked
    WHERE (actors IS NULL OR actors_names IS NOT NULL)
        AND (writers IS NULL OR writers_names IS NOT NULL)
        AND coalesce(list_bool_and([contains(x, ',') FOR x IN list_concat(actors, writers)]), true)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id)
), entries AS (
    SELECT *, (generate_subscripts(items, 1) - 1)::INT AS item, unnest(items) AS text,
        field IN ('actors', 'writers') AS is_pair
    FROM winners
    UNPIVOT (
        items FOR field IN (title, director, genre, actors_names, writers_names, actors, writers))
)
SELECT id, field, item, CASE WHEN is_pair THEN text[strpos(text, ',') + 1:] ELSE text END AS value,
    CASE WHEN is_pair THEN split_part(text, ',', 1) END AS person_id, row_id, imdb_rating
FROM entries WHERE text IS NOT NULL
