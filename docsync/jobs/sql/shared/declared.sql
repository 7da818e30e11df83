-- The three models. The parent of a top-level field is '$'.
SELECT * FROM (VALUES
    ('movies', '$', 'id', 'text', true), ('movies', '$', 'imdb_rating', 'number', true),
    ('movies', '$', 'genre', 'texts', true), ('movies', '$', 'title', 'text', true),
    ('movies', '$', 'description', 'text', false), ('movies', '$', 'director', 'text', false),
    ('movies', '$', 'actors_names', 'texts', false),
    ('movies', '$', 'writers_names', 'texts', false),
    ('movies', '$', 'actors', 'records', false), ('movies', '$', 'writers', 'records', false),
    ('movies', 'actors', 'id', 'text', true), ('movies', 'actors', 'name', 'text', true),
    ('movies', 'writers', 'id', 'text', true), ('movies', 'writers', 'name', 'text', true),
    ('genre', '$', 'id', 'text', true), ('genre', '$', 'name', 'text', true),
    ('genre', '$', 'description', 'text', false), ('genre', '$', 'film_ids', 'records', false),
    ('genre', 'film_ids', 'id', 'text', true), ('genre', 'film_ids', 'title', 'text', true),
    ('genre', 'film_ids', 'imdb_rating', 'number', false),
    ('person', '$', 'id', 'text', true), ('person', '$', 'fullname', 'text', true),
    ('person', '$', 'film_ids', 'records', false),
    ('person', 'film_ids', 'id', 'text', true), ('person', 'film_ids', 'title', 'text', true),
    ('person', 'film_ids', 'imdb_rating', 'number', false),
    ('person', 'film_ids', 'role', 'text', true)
) fields(index_name, parent, field, kind, required)
