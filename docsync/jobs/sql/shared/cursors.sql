SELECT index_name, last_id, page_size, coalesce(
    CASE WHEN regexp_matches(state_value, ':\d\d(\.\d+)?[+-]\d\d(:\d\d)?$')
        THEN make_timestamp(epoch_us(try_cast(state_value AS TIMESTAMPTZ)))
        ELSE try_cast(state_value AS TIMESTAMP) END,
    TIMESTAMP '1970-01-01') AS cursor_time
FROM (VALUES
    ('movies', 'film_work_updated_at', 500),
    ('genre', 'genre_updated_at', 500),
    ('person', 'person_updated_at', 2000)) indexes(index_name, state_key, page_size)
LEFT JOIN sync_state USING (state_key)
