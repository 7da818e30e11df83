SELECT 'movies' AS index_name, id, title, NULL AS name, NULL AS fullname, description,
    rating AS imdb_rating
FROM filmwork
UNION ALL SELECT 'genre', id, NULL, name, NULL, description, NULL FROM genre
UNION ALL SELECT 'person', id, NULL, NULL, full_name, NULL, NULL FROM person
