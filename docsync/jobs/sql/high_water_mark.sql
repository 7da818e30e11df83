-- uses: pending
SELECT index_name, max(updated_at) AS updated_at, arg_max(id, place) AS id FROM pending GROUP BY 1
