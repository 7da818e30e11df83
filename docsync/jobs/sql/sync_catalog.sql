-- uses: cursors, pending, verdicts
SELECT index_name, count(id) AS extracted,
    count(*) FILTER (valid) AS loaded, count(*) FILTER (NOT valid) AS rejected,
    coalesce(sum(n_records) FILTER (valid), 0)::BIGINT AS n_records,
    strftime(coalesce(max(updated_at), cursor_time), '%Y-%m-%d %H:%M:%S.%f') AS cursor_text,
    coalesce(max({t: updated_at, id: id}).id, last_id) AS cursor_id
FROM cursors
LEFT JOIN (FROM verdicts SEMI JOIN pending USING (index_name, id) WHERE is_root) USING (index_name)
GROUP BY index_name, cursor_time, last_id
