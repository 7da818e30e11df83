-- uses: pending, verdicts
WITH backlog AS (
    SELECT id, pending.updated_at, place, valid, count(*) OVER () AS total
    FROM pending JOIN verdicts USING (index_name, id, age) WHERE index_name = 'movies'
)
SELECT ((place - 1) // greatest(500, (total + 4) // 5) + 1)::INT AS page_no, count(*) AS extracted,
    count(*) FILTER (valid) AS loaded, count(*) FILTER (NOT valid) AS rejected,
    max(updated_at) AS cursor_updated_at, arg_max(id, place) AS cursor_id,
    min(total - place) AS backlog_after
FROM backlog GROUP BY page_no
