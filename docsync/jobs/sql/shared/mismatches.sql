-- uses: roots, fed_documents
SELECT index_name, id,
    CASE WHEN is_root IS NULL THEN 'orphan' WHEN write_id IS NULL THEN 'missing'
        WHEN roots.label IS DISTINCT FROM fed.label OR coalesce(rating, 0) <> imdb_rating
        THEN 'outdated' END AS finding,
    roots.label AS source_label, fed.label AS target_label
FROM roots FULL JOIN fed_documents fed USING (index_name, id) WHERE finding IS NOT NULL
