SELECT DISTINCT change_id, id, updated_at FROM filmwork_changes
WHERE updated_at IS NOT NULL AND {t: updated_at, id: id} > (
    SELECT max({t: updated_at, id: id}) FROM filmwork WHERE updated_at > TIMESTAMP '1970-01-01')
