-- Every declared field, list item and member of the readable writes, coerced and judged.
-- uses: writes, declared
WITH top_level AS (
    SELECT write_id, index_name, field AS path, 0 AS item, kind, required, doc -> field AS value
    FROM writes JOIN declared USING (index_name) WHERE readable AND parent = '$'
), items AS (
    SELECT write_id, index_name, path, (generate_subscripts(value -> '$[*]', 1) - 1)::INT AS item,
        kind[:-2] AS kind, true AS required, unnest(value -> '$[*]') AS value
    FROM top_level WHERE kind IN ('texts', 'records') AND json_type(value) = 'ARRAY'
), members AS (
    SELECT write_id, items.index_name, path || '.' || field, item, declared.kind,
        declared.required AND json_type(value) = 'OBJECT', value -> field
    FROM items JOIN declared ON declared.index_name = items.index_name AND parent = path
)
SELECT *,
    coalesce(json_type(value), 'NULL') AS found,
    CASE WHEN kind = 'text' AND found NOT IN ('ARRAY', 'OBJECT')
        THEN value ->> '$' END AS text_value,
    CASE WHEN kind = 'number' AND (found = 'DOUBLE' OR (value ->> '$') ~ '-?[0-9]+(\.[0-9]+)?')
        THEN try_cast(value ->> '$' AS DOUBLE) END AS number_value,
    CASE WHEN found = 'NULL' THEN CASE WHEN required THEN 'missing' END
        WHEN kind IN ('texts', 'records') THEN CASE WHEN found <> 'ARRAY' THEN 'type' END
        WHEN kind = 'record' THEN CASE WHEN found <> 'OBJECT' THEN 'type' END
        WHEN text_value IS NULL AND number_value IS NULL THEN 'type' END AS problem
FROM (FROM top_level UNION ALL FROM items UNION ALL FROM members)
