-- uses: roots
SELECT index_name, id AS _id, id FROM roots
