SELECT filmwork_id, role, person_id, full_name
FROM person_filmwork JOIN person ON id = person_id
WHERE filmwork_id IS NOT NULL AND role IS NOT NULL
