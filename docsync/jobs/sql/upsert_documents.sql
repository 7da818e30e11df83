-- uses: fed_documents
SELECT index_name, id, write_id, versions, label, description, imdb_rating, n_records
FROM fed_documents
