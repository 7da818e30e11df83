-- uses: pending
SELECT index_name, id, updated_at, (place - 1) // page_size + 1 AS page_no,
    ((place - 1) % page_size + 1)::INT AS row_no
FROM pending
