-- uses: roots
WITH embedded(index_name, id, child_index, child_id) AS (
    SELECT 'movies', filmwork_id, 'genre', genre_id FROM genre_filmwork
    UNION SELECT 'movies', filmwork_id, 'person', person_id FROM person_filmwork
    WHERE role IN ('actor', 'writer', 'director')
    UNION SELECT 'genre', genre_id, 'movies', filmwork_id FROM genre_filmwork
    UNION SELECT 'person', person_id, 'movies', filmwork_id FROM person_filmwork
)
SELECT root.index_name, root.id, root.updated_at, count(*) AS n_newer,
    max(child.updated_at) AS newest_embedded
FROM embedded JOIN roots root USING (index_name, id)
JOIN roots child ON child.index_name = child_index AND child.id = child_id
WHERE child.updated_at > root.updated_at GROUP BY ALL
