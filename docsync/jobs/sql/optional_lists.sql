-- uses: credit_lists
SELECT filmwork_id AS id, nullif(count(*) FILTER (role = 'actor'), 0)::INT AS n_actors,
    nullif(count(*) FILTER (role = 'writer'), 0)::INT AS n_writers
FROM credit_lists WHERE role IN ('actor', 'writer', 'director') GROUP BY 1
