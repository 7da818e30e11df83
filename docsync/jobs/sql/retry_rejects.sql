-- uses: movie_builds
SELECT id, new.title, old.errors AS errors_before, new.errors AS errors_after,
    new.valid AS recovered
FROM movie_builds old JOIN movie_builds new USING (id)
WHERE old.edition = 'given' AND old.is_root AND NOT old.valid
    AND new.edition = 'newest' AND new.age = 1
