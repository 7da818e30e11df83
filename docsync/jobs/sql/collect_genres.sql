SELECT filmwork_id AS id, string_agg(name, '|' ORDER BY name) AS genre
FROM genre_filmwork JOIN genre ON genre.id = genre_id WHERE filmwork_id IS NOT NULL GROUP BY 1
