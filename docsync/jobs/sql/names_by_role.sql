-- uses: credit_lists
SELECT filmwork_id, role, string_agg(full_name, '|' ORDER BY person_id) AS names
FROM credit_lists GROUP BY ALL
