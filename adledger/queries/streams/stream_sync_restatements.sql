-- uses: sound_records
WITH batch AS (
    SELECT * EXCLUDE (response_id, position, run_id, fetched_at,
                      advertiser_id, advertiser_name, first_goal_type),
           fetched_at AS _loaded_at, 'ads_graphql_api' AS _source
    FROM sound_records
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, date ORDER BY fetched_at DESC, response_id DESC, position DESC
    ) = 1
)
SELECT h.* FROM ad_history h ANTI JOIN batch USING (ad_id, date)
UNION ALL
SELECT b.* FROM batch b LEFT JOIN ad_history USING (ad_id, date)
