-- uses: synced, flat_movies
SELECT flat.*, batch_no FROM flat_movies SEMI JOIN synced USING (index_name, id, age)
WHERE edition = 'given'
