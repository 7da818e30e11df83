-- uses: versions
SELECT filmwork_id AS film_id, role, count(*) AS n_credits,
    string_agg(label, '|' ORDER BY id) AS names
FROM person_filmwork JOIN versions ON index_name = 'person' AND id = person_id AND age = 1
WHERE role IN ('actor', 'writer', 'director') AND filmwork_id IN (SELECT id FROM filmwork)
GROUP BY filmwork_id, role HAVING bool_or(id IN (SELECT id FROM person_changes))
