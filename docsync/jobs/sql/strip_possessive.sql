-- uses: tokens
SELECT regexp_replace(term, '[''’]s$', '') AS base, count(*) AS occurrences,
    count(*) FILTER (regexp_matches(term, '[''’]s$')) AS possessives
FROM tokens GROUP BY base
