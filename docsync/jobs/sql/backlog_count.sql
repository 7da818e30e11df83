-- uses: cursors, roots, pending
SELECT index_name, c.cursor_time, count(r.id) AS total_rows, count(place) AS pending_rows,
    count(*) FILTER (NOT r.stamped) AS unstamped_rows,
    min(p.updated_at) AS oldest_pending, max(p.updated_at) AS newest_pending
FROM cursors c LEFT JOIN roots r USING (index_name) LEFT JOIN pending p USING (index_name, id)
GROUP BY ALL
