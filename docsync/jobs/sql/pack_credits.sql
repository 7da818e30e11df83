-- uses: credit_lists
SELECT filmwork_id, role, count(*) AS n_credits,
    string_agg(full_name, '|' ORDER BY person_id) AS names,
    string_agg(concat(person_id, ',', full_name), '|' ORDER BY person_id) AS id_names
FROM credit_lists GROUP BY ALL
