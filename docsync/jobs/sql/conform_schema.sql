-- uses: write_values
SELECT write_id, path AS field, item, text_value, number_value
FROM write_values WHERE kind IN ('text', 'number')
