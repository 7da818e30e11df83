-- uses: verdicts, movies, children
FROM (
    SELECT index_name, 'id' AS field, id AS value, id FROM verdicts WHERE is_root AND valid
    UNION SELECT index_name, 'description', description, id FROM verdicts
    WHERE is_root AND valid AND index_name = 'genre'
    UNION SELECT index_name, 'genre', unnest(genre), id FROM movies
    UNION SELECT index_name, 'title.raw', title, id FROM movies
    UNION SELECT index_name, path || '.id', child_id, id FROM children
    UNION SELECT index_name, path || '.role', role, id FROM children
) WHERE value IS NOT NULL
