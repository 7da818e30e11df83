SELECT person.id, filmwork_id AS film_id, title, rating, role
FROM person
LEFT JOIN (person_filmwork JOIN filmwork ON filmwork.id = filmwork_id) ON person.id = person_id
