-- uses: writes
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY index_name) AS total FROM writes WHERE doc IS NOT NULL
)
SELECT index_name, entry.key AS field,
    CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type,
    count(*) AS n_writes, count(*) / max(total) AS share,
    min(batch_no) AS first_batch, max(batch_no) AS last_batch, min(write_id) AS example_write_id
FROM objects, json_each(doc) entry GROUP BY ALL
