-- uses: movies, movie_builds
SELECT id,
    CASE WHEN old.valid IS NULL THEN 'insert' WHEN new.valid IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    CASE WHEN action = 'update' THEN concat_ws(',',
        CASE WHEN old.actors IS DISTINCT FROM new.actors THEN 'actors' END,
        CASE WHEN old.actors_names IS DISTINCT FROM new.actors_names THEN 'actors_names' END,
        CASE WHEN old.description IS DISTINCT FROM new.description THEN 'description' END,
        CASE WHEN old.director IS DISTINCT FROM new.director THEN 'director' END,
        CASE WHEN old.genre IS DISTINCT FROM new.genre THEN 'genre' END,
        CASE WHEN old.imdb_rating <> new.imdb_rating THEN 'imdb_rating' END,
        CASE WHEN old.title <> new.title THEN 'title' END,
        CASE WHEN old.writers IS DISTINCT FROM new.writers THEN 'writers' END,
        CASE WHEN old.writers_names IS DISTINCT FROM new.writers_names THEN 'writers_names' END)
    END AS changed_fields,
    coalesce(new.title, old.title) AS title
FROM movies old
FULL JOIN (FROM movie_builds WHERE edition = 'newest' AND age = 1 AND valid) new USING (id)
WHERE changed_fields IS DISTINCT FROM ''
