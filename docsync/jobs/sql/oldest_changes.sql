-- uses: pending
SELECT index_name, place::INT AS row_no, id, label FROM pending WHERE place <= 250
