-- uses: cursors, verdicts
SELECT index_name, count(*) FILTER (valid) AS n_documents,
    coalesce(sum(n_records) FILTER (valid), 0)::BIGINT AS n_records
FROM cursors LEFT JOIN (FROM verdicts WHERE is_root) USING (index_name) GROUP BY index_name
