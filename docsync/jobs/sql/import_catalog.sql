-- uses: verdicts
SELECT index_name, id, label, n_records FROM verdicts WHERE is_root AND stamped AND valid
