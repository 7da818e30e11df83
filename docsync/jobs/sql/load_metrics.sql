-- uses: versions, offers
WITH fates AS (
    SELECT index_name, id, age,
        CASE WHEN NOT past_cursor THEN 'late' WHEN NOT valid THEN 'rejected'
            WHEN batch_no = min(batch_no) FILTER (past_cursor AND valid)
                OVER (PARTITION BY index_name, id) THEN 'inserted'
            ELSE 'replaced' END AS fate
    FROM offers
)
SELECT index_name, batch_no, count(*) AS received, count(*) FILTER (NOT stamped) AS unstamped,
    count(*) FILTER (stamped AND fate IS NULL) AS superseded,
    count(*) FILTER (fate = 'late') AS late, count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'replaced') AS replaced
FROM versions LEFT JOIN fates USING (index_name, id, age) GROUP BY ALL
