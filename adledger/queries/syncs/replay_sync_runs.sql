-- uses: staged_records
WITH batch AS (
    SELECT * EXCLUDE (run_no, place)
    FROM staged_records
    QUALIFY row_number() OVER (PARTITION BY ad_id, date ORDER BY place DESC) = 1
)
SELECT h.* FROM ad_history h ANTI JOIN batch USING (ad_id, date)
UNION ALL
SELECT b.* FROM batch b LEFT JOIN ad_history USING (ad_id, date)
