-- uses: writes, write_values
SELECT write_id, path, problem FROM write_values WHERE problem IS NOT NULL
UNION SELECT write_id, '$', 'unreadable' FROM writes WHERE NOT readable
