-- uses: writes, write_values, declared
SELECT * FROM (
    SELECT write_id, index_name, '$' AS parent, unnest(json_keys(doc)) AS field
    FROM writes WHERE readable
    UNION ALL
    SELECT write_id, index_name, path, unnest(json_keys(value))
    FROM write_values WHERE kind = 'record' AND found = 'OBJECT'
) ANTI JOIN declared USING (index_name, parent, field)
