WITH directed AS (
    SELECT DISTINCT person_id AS id, filmwork_id, rating
    FROM person_filmwork JOIN filmwork ON filmwork.id = filmwork_id WHERE role = 'director'
), genres AS (
    SELECT directed.id, string_agg(DISTINCT name, '|' ORDER BY name) AS genres
    FROM directed JOIN genre_filmwork USING (filmwork_id) JOIN genre ON genre.id = genre_id
    GROUP BY 1
)
SELECT id, full_name AS fullname, count(*) AS n_films, avg(rating) AS mean_rating, genres
FROM person JOIN directed USING (id) LEFT JOIN genres USING (id)
WHERE updated_at > TIMESTAMP '1970-01-01' AND full_name IS NOT NULL GROUP BY ALL
