-- The distinct writes; "doc" is the body if it is a JSON object.
SELECT *, index_name IN ('movies', 'genre', 'person') AND doc IS NOT NULL AS readable
FROM (
    SELECT DISTINCT *,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT'
            THEN try_cast(body AS JSON) END AS doc
    FROM document_feed
)
