-- uses: undeclared_keys
SELECT write_id, parent, field, index_name, count(*) AS occurrences
FROM undeclared_keys GROUP BY ALL
