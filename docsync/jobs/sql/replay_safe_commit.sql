-- uses: offers
WITH extracted AS (FROM offers WHERE index_name = 'movies' AND past_cursor)
SELECT batch_no, max(updated_at) AS cursor_updated_at, max({t: updated_at, id: id}).id AS cursor_id,
    count(*) FILTER (valid) AS written, count(*) FILTER (NOT valid) AS rejected,
    (SELECT count(DISTINCT e.id) FROM extracted e WHERE e.valid AND e.batch_no <= cycle.batch_no)
        AS target_size
FROM extracted cycle GROUP BY batch_no
