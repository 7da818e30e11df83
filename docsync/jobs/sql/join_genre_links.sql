SELECT filmwork_id, genre_id, name FROM genre_filmwork JOIN genre ON id = genre_id
