-- uses: roots
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT index_name, id, updated_at,
        row_number() OVER (PARTITION BY index_name ORDER BY updated_at, id) AS place,
        count(*) OVER (PARTITION BY index_name ORDER BY updated_at) AS run_end
    FROM roots WHERE stamped
), page_ends AS (
    SELECT index_name, 1::BIGINT AS page_no, place, run_end FROM ranked WHERE place = 250
    UNION ALL
    SELECT r.index_name, page_no + 1, r.place, r.run_end
    FROM page_ends p JOIN ranked r ON r.index_name = p.index_name AND r.place = p.run_end + 250
)
SELECT index_name, id, updated_at, page_no
FROM ranked r JOIN page_ends p USING (index_name, run_end) WHERE r.place > p.place
