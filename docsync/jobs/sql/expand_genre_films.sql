SELECT genre.id, filmwork_id AS film_id, title, rating
FROM genre
LEFT JOIN (genre_filmwork JOIN filmwork ON filmwork.id = filmwork_id) ON genre.id = genre_id
