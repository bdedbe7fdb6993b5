-- uses: records
-- The records that can become fact rows.
SELECT * EXCLUDE (date_text, reason) FROM records WHERE reason IS NULL
