-- uses: versions, roots
WITH newest AS (
    FROM versions WHERE index_name = 'movies' AND (is_root OR label IS NOT NULL)
    QUALIFY age = min(age) OVER (PARTITION BY id)
), edits(film_id, title, imdb_rating) AS (
    SELECT id, label, rating FROM newest EXCEPT SELECT id, title, rating FROM filmwork
), links(index_name, id, film_id, role) AS (
    SELECT 'genre', genre_id, filmwork_id, NULL FROM genre_filmwork
    UNION SELECT 'person', person_id, filmwork_id, role FROM person_filmwork
)
SELECT index_name, id, film_id,
    CASE WHEN film_id IN (SELECT id FROM filmwork) THEN 'changed' ELSE 'added' END AS action,
    title, imdb_rating, count(*) AS n_records
FROM links JOIN edits USING (film_id) SEMI JOIN roots USING (index_name, id)
GROUP BY index_name, id, film_id, title, imdb_rating
