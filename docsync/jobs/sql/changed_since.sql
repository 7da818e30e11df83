-- uses: pending
SELECT index_name, id, updated_at FROM pending
