-- uses: verdicts
SELECT index_name,
    CASE WHEN size = 0 THEN 0 ELSE (2 ** floor(log2(size)))::BIGINT END AS size_class,
    count(*) AS n_documents, sum(size)::BIGINT AS n_records, max(size) AS max_records,
    first(id ORDER BY size DESC, id) AS largest_id
FROM (SELECT index_name, id, n_records AS size FROM verdicts WHERE is_root) GROUP BY 1, 2
