-- uses: versions
SELECT index_name, batch_no, (
    SELECT max({t: v.updated_at, id: v.id}) FROM versions v
    WHERE v.stamped AND v.index_name = cycles.index_name AND v.batch_no < cycles.batch_no
) AS cursor
FROM (SELECT DISTINCT index_name, batch_no FROM versions) cycles
