WITH old AS (
    SELECT * EXCLUDE (archive_id) FROM load_archive
    WHERE _loaded_at <= TIMESTAMPTZ '2024-05-19 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, date ORDER BY _loaded_at DESC, archive_id DESC
    ) = 1
)
SELECT * FROM ad_history WHERE _loaded_at <= TIMESTAMPTZ '2024-05-19 00:00:00+00'
UNION ALL
SELECT old.* FROM ad_history h JOIN old USING (ad_id, date)
WHERE h._loaded_at > TIMESTAMPTZ '2024-05-19 00:00:00+00'
