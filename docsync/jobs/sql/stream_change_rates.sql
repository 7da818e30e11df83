-- uses: versions
SELECT index_name, date_trunc('minute', committed_at) AS window_start, count(*) AS n_changes,
    count(DISTINCT id) AS n_ids, count(*) FILTER (label IS NULL) AS n_unlabelled,
    count(*) FILTER (committed_at > updated_at + INTERVAL 60 SECOND) AS n_delayed,
    max(updated_at) AS max_updated_at
FROM versions WHERE NOT is_root GROUP BY ALL
