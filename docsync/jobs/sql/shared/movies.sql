-- uses: movie_builds
SELECT * FROM movie_builds WHERE edition = 'given' AND is_root AND valid
