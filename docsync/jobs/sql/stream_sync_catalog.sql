-- uses: verdicts
SELECT index_name, id, label, n_records, updated_at, change_id FROM verdicts WHERE stamped AND valid
QUALIFY age = min(age) OVER (PARTITION BY index_name, id)
