SELECT film_id, field, child_id, name,
    CASE WHEN contains(name, '|') THEN 'split' ELSE 'cut' END AS effect, surviving_text
FROM (
    SELECT filmwork_id AS film_id, 'genre' AS field, id AS child_id, name,
        split_part(name, '|', 1) AS surviving_text
    FROM genre_filmwork JOIN genre ON id = genre_id
    UNION
    SELECT filmwork_id, role || 's', id, full_name,
        split_part(split_part(full_name, '|', 1), ',', 1)
    FROM person_filmwork JOIN person ON id = person_id WHERE role IN ('actor', 'writer')
)
WHERE name <> surviving_text AND film_id IN (SELECT id FROM filmwork)
