-- uses: sound_records answers
WITH named AS (
    SELECT campaign.campaignGroup.advertiser.id FROM ad_catalog WHERE campaign.goalType = 'CPC'
), yielded AS (
    SELECT response_id FROM answers
    WHERE advertiser_id IN (FROM named)
      AND greatest(date_from, DATE '2024-05-28') <= least(date_to, DATE '2024-06-03')
), batch AS (
    SELECT * EXCLUDE (response_id, position, run_id, fetched_at,
                      advertiser_id, advertiser_name, first_goal_type),
           TIMESTAMPTZ '2024-06-21 09:00:00+00' AS _loaded_at, 'ads_graphql_api' AS _source
    FROM sound_records
    WHERE response_id IN (FROM yielded) AND advertiser_id IN (FROM named)
      AND date BETWEEN '2024-05-28' AND '2024-06-03'
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, date ORDER BY fetched_at DESC, response_id DESC, position DESC
    ) = 1
)
SELECT h.* FROM ad_history h ANTI JOIN batch USING (ad_id, date)
UNION ALL
SELECT b.* FROM batch b LEFT JOIN ad_history USING (ad_id, date)
