-- uses: offers, movie_builds
SELECT id, title, m.description, imdb_rating, o.updated_at, o.batch_no, NOT past_cursor AS recovered
FROM offers o JOIN movie_builds m USING (index_name, id, age)
WHERE edition = 'given' AND o.valid
    AND (past_cursor OR o.updated_at >= cursor.t - INTERVAL 15 MINUTE)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY o.updated_at DESC, o.batch_no) = 1
