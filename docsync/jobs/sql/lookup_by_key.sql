-- uses: versions, roots
SELECT index_name, id, is_root IS NOT NULL AS found, updated_at
FROM (SELECT DISTINCT index_name, id FROM versions WHERE NOT is_root)
LEFT JOIN roots USING (index_name, id)
