-- uses: verdicts, pending
SELECT index_name, id, label, n_records
FROM verdicts SEMI JOIN pending USING (index_name, id) WHERE is_root AND valid
