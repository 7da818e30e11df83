-- uses: versions, cycle_cursors
SELECT index_name, change_id, batch_no, id, updated_at,
    CASE WHEN NOT stamped THEN 'unstamped' WHEN updated_at < cursor.t THEN 'behind'
        WHEN updated_at = cursor.t AND id <= cursor.id THEN 'tie' END AS reason,
    CASE WHEN stamped THEN epoch_us(cursor.t) - epoch_us(updated_at) END AS behind_micros
FROM versions JOIN cycle_cursors USING (index_name, batch_no)
WHERE NOT is_root AND reason IS NOT NULL
