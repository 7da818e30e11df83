SELECT id, coalesce(rating, 0) AS imdb_rating FROM filmwork
