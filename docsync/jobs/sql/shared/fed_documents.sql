-- uses: accepted_writes
SELECT *, count(*) OVER (PARTITION BY index_name, id) AS versions FROM accepted_writes
QUALIFY row_number() OVER (PARTITION BY index_name, id ORDER BY batch_no DESC, write_id DESC) = 1
