-- uses: tokens
SELECT field, id, pos, term,
    pos - lag(pos, 1, -1) OVER (PARTITION BY field, id ORDER BY pos) - 1 AS gap
FROM tokens WHERE term NOT IN (SELECT word FROM stop_words WHERE lang IN ('english', 'russian'))
