-- uses: event_ad_days
WITH batch AS (
    SELECT ad_id, ad_name, date, campaign.id AS campaign_id, campaign.name AS campaign_name,
           campaign.campaignGroup.id AS campaign_group_id,
           campaign.campaignGroup.name AS campaign_group_name, campaign.goalType,
           e.* EXCLUDE (ad_id, date),
           (SELECT max(received_at) FROM delivery_events) AS _loaded_at,
           'delivery_events' AS _source
    FROM event_ad_days e JOIN ad_catalog USING (ad_id)
    WHERE campaign IS NOT NULL
)
SELECT h.* FROM ad_history h ANTI JOIN batch USING (ad_id, date)
UNION ALL
SELECT b.* FROM batch b LEFT JOIN ad_history USING (ad_id, date)
