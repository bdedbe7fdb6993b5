-- uses: typed_staging
-- The history after the staged keys that have just one distinct row are merged into it.
WITH batch AS (
    SELECT * FROM (SELECT DISTINCT * FROM typed_staging)
    WHERE ad_id IS NOT NULL AND date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ad_id, date) = 1
)
SELECT h.* FROM ad_history h ANTI JOIN batch USING (ad_id, date)
UNION ALL
SELECT b.* FROM batch b LEFT JOIN ad_history USING (ad_id, date)
