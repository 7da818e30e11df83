SELECT id, concat(id, ',', full_name) AS pair FROM person
