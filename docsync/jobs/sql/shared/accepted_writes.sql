-- uses: writes, write_values
SELECT write_id, batch_no, writes.index_name,
    max(text_value) FILTER (path = 'id') AS id,
    max(text_value) FILTER (path IN ('title', 'name', 'fullname')) AS label,
    max(text_value) FILTER (path = 'description') AS description,
    max(number_value) FILTER (path = 'imdb_rating') AS imdb_rating,
    count(*) FILTER (kind = 'record') AS n_records
FROM writes JOIN write_values USING (write_id)
GROUP BY ALL HAVING count(problem) = 0
