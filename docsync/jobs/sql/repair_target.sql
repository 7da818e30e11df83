-- uses: mismatches, verdicts
SELECT index_name, id,
    CASE WHEN finding = 'orphan' THEN 'deleted' WHEN valid THEN 'loaded' ELSE 'rejected' END
        AS outcome
FROM mismatches LEFT JOIN (FROM verdicts WHERE is_root) USING (index_name, id)
