-- The versions that the targets hold after all polling cycles.
-- uses: offers
SELECT * FROM offers WHERE past_cursor AND valid
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY index_name, id)
