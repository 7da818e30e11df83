-- uses: credit_lists
SELECT filmwork_id, role,
    (row_number() OVER (PARTITION BY filmwork_id, role ORDER BY person_id) - 1)::INT AS item,
    person_id, full_name AS name
FROM credit_lists
