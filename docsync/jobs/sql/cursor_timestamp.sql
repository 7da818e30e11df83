-- uses: roots
SELECT index_name, id, strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS cursor_text,
    coalesce(updated_at, TIMESTAMP '1970-01-01') AS cursor_time
FROM roots
