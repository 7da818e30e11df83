-- uses: flat_movies
WITH directing AS (
    SELECT filmwork_id, count(*) AS n,
        string_agg(id || ':' || full_name, '|' ORDER BY id) AS directors
    FROM (SELECT DISTINCT * FROM person_filmwork) JOIN person ON id = person_id
    WHERE role = 'director' AND full_name IS NOT NULL GROUP BY 1
), belonging AS (
    SELECT filmwork_id, string_agg(id || ':' || name, '|' ORDER BY id) AS genres
    FROM (SELECT DISTINCT * FROM genre_filmwork) JOIN genre ON id = genre_id GROUP BY 1
)
SELECT id, title, director, flat.actors, directors, genres, coalesce(n, 0) AS n_directors
FROM flat_movies
LEFT JOIN directing ON directing.filmwork_id = id LEFT JOIN belonging ON belonging.filmwork_id = id
WHERE edition = 'given' AND is_root
