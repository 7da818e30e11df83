-- uses: versions
WITH kept AS (
    FROM versions WHERE index_name = 'movies' AND updated_at IS NOT NULL
    QUALIFY age = min(age) OVER (PARTITION BY id, updated_at)
), compared AS (
    SELECT *, CASE WHEN row_number() OVER film > 1 THEN concat_ws(',',
        CASE WHEN description IS DISTINCT FROM lag(description) OVER film THEN 'description' END,
        CASE WHEN rating IS DISTINCT FROM lag(rating) OVER film THEN 'rating' END,
        CASE WHEN label IS DISTINCT FROM lag(label) OVER film THEN 'title' END) END AS changed
    FROM kept WINDOW film AS (PARTITION BY id ORDER BY updated_at)
), numbered AS (
    SELECT *,
        count(*) FILTER (changed IS DISTINCT FROM '') OVER (PARTITION BY id ORDER BY updated_at)
        AS version_no
    FROM compared
)
SELECT id, version_no, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    label AS title, rating, count(*) AS n_writes, nullif(max(changed), '') AS changed_fields
FROM numbered GROUP BY id, version_no, label, rating
