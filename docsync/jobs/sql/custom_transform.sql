-- uses: movie_builds
SELECT id, tidy[1] AS title, tidy[2] AS description, tidy IS DISTINCT FROM raw AS changed,
    valid AND tidy[1] IS NOT NULL AS valid
FROM (
    SELECT id, valid, [title, description] AS raw,
        [nullif(trim(regexp_replace(x, '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' '), '') FOR x IN raw]
            AS tidy
    FROM movie_builds WHERE edition = 'given' AND is_root
)
