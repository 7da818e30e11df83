-- Every film version, built once from the given and once from the newest genres and people.
-- uses: versions
WITH children AS (
    SELECT 'given' AS edition, * FROM versions WHERE is_root
    UNION ALL SELECT 'newest', * FROM versions WHERE age = 1
), genres AS (
    SELECT edition, filmwork_id AS id, list(label ORDER BY label) AS genre
    FROM genre_filmwork JOIN children ON index_name = 'genre' AND children.id = genre_id
    WHERE label IS NOT NULL
    GROUP BY edition, filmwork_id
), credits AS (
    SELECT edition, filmwork_id AS id,
        string_agg(label, '|' ORDER BY person_id) FILTER (role = 'director') AS director,
        list(label ORDER BY person_id) FILTER (role = 'actor') AS actors_names,
        list(label ORDER BY person_id) FILTER (role = 'writer') AS writers_names,
        list({id: person_id, name: label} ORDER BY person_id) FILTER (role = 'actor') AS actors,
        list({id: person_id, name: label} ORDER BY person_id) FILTER (role = 'writer') AS writers,
        count(*) FILTER (role = 'actor' AND label IS NULL) AS nameless_actors,
        count(*) FILTER (role = 'writer' AND label IS NULL) AS nameless_writers
    FROM person_filmwork JOIN children ON index_name = 'person' AND children.id = person_id
    GROUP BY edition, filmwork_id
)
SELECT *,
    label AS title,
    coalesce(rating, 0) AS imdb_rating,
    coalesce(len(actors), 0) + coalesce(len(writers), 0) AS n_records,
    concat_ws(',',
        CASE WHEN nameless_actors > 0 THEN 'actors.name' END,
        CASE WHEN genre IS NULL THEN 'genre' END,
        CASE WHEN label IS NULL THEN 'title' END,
        CASE WHEN nameless_writers > 0 THEN 'writers.name' END) AS errors,
    errors = '' AS valid
FROM (SELECT unnest(['given', 'newest']) AS edition, * FROM versions WHERE index_name = 'movies')
LEFT JOIN genres USING (edition, id)
LEFT JOIN credits USING (edition, id)
