-- uses: writes, accepted_writes, undeclared_keys
WITH admitted AS (
    SELECT write_id, id,
        row_number() OVER (PARTITION BY index_name, id ORDER BY batch_no DESC, write_id DESC) AS age
    FROM accepted_writes ANTI JOIN undeclared_keys USING (write_id)
)
SELECT write_id, index_name, id,
    CASE WHEN NOT readable THEN 'unreadable'
        WHEN write_id NOT IN (SELECT write_id FROM accepted_writes) THEN 'invalid'
        WHEN age IS NULL THEN 'undeclared'
        WHEN age = 1 THEN 'stored' ELSE 'superseded' END AS outcome
FROM writes LEFT JOIN admitted USING (write_id)
