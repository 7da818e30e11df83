-- uses: credit_lists
SELECT filmwork_id AS id,
    string_agg(pair, '|' ORDER BY person_id) FILTER (role = 'actor') AS actor,
    string_agg(pair, '|' ORDER BY person_id) FILTER (role = 'writer') AS writer,
    string_agg(pair, '|' ORDER BY person_id) FILTER (role = 'director') AS director
FROM (SELECT *, concat(person_id, ':', full_name) AS pair FROM credit_lists)
WHERE role IN ('actor', 'writer', 'director') GROUP BY 1
