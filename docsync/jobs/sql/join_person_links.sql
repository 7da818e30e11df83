SELECT filmwork_id, person_id, role, full_name FROM person_filmwork JOIN person ON id = person_id
