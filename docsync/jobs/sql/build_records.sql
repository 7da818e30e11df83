SELECT id, json_object('id', id, 'title', title)::VARCHAR AS record FROM filmwork
