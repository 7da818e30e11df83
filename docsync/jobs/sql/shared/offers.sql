-- The rows that the polling cycles offer, each with the cursor of its cycle.
-- uses: verdicts, cycle_cursors
SELECT *, coalesce({t: updated_at, id: id} > cursor, true) AS past_cursor
FROM verdicts JOIN cycle_cursors USING (index_name, batch_no)
WHERE stamped
QUALIFY age = min(age) OVER (PARTITION BY index_name, batch_no, id)
