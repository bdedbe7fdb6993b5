-- uses: versions
-- Each archived key as last loaded.
SELECT * EXCLUDE (archive_id, age_days)
FROM versions
QUALIFY row_number() OVER (PARTITION BY ad_id, date ORDER BY _loaded_at DESC) = 1
