-- uses: renamed_movies
SELECT flat.* FROM renamed_movies
