-- uses: roots, cursors
SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY updated_at, id) AS place
FROM roots JOIN cursors USING (index_name)
WHERE updated_at > cursor_time OR (updated_at = cursor_time AND id > last_id)
