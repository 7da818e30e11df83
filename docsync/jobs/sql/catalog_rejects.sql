-- uses: roots, movie_builds, film_records
WITH films AS (FROM movie_builds WHERE edition = 'given' AND is_root),
records AS (FROM film_records SEMI JOIN roots USING (index_name, id))
SELECT index_name, id,
    CASE index_name WHEN 'movies' THEN 'title' WHEN 'genre' THEN 'name' ELSE 'fullname' END AS path,
    1::BIGINT AS n_faults
FROM roots WHERE label IS NULL
UNION ALL SELECT index_name, id, 'genre', 1 FROM films WHERE genre IS NULL
UNION ALL SELECT index_name, id, 'actors.name', nameless_actors FROM films WHERE nameless_actors > 0
UNION ALL
SELECT index_name, id, 'writers.name', nameless_writers FROM films WHERE nameless_writers > 0
UNION ALL
SELECT index_name, id, 'film_ids.title', count(*) FROM records WHERE title IS NULL GROUP BY ALL
UNION ALL
SELECT index_name, id, 'film_ids.role', count(*) FROM records
WHERE index_name = 'person' AND role IS NULL GROUP BY ALL
