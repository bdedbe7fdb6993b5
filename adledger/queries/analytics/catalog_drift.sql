-- uses: current_ads
WITH compared AS (
    SELECT ad_id, last_date,
           concat_ws(
               ',',
               if(h.ad_name IS DISTINCT FROM c.ad_name, 'ad_name', NULL),
               if(campaign_id IS DISTINCT FROM campaign.id, 'campaign_id', NULL),
               if(campaign_name IS DISTINCT FROM campaign.name, 'campaign_name', NULL),
               if(campaign_group_id IS DISTINCT FROM campaign.campaignGroup.id,
                  'campaign_group_id', NULL),
               if(campaign_group_name IS DISTINCT FROM campaign.campaignGroup.name,
                  'campaign_group_name', NULL),
               if(goalType IS DISTINCT FROM campaign.goalType, 'goalType', NULL)
           ) AS changed_columns
    FROM current_ads h JOIN ad_catalog c USING (ad_id)
)
SELECT ad_id, 'stale' AS finding, changed_columns, last_date
FROM compared WHERE changed_columns <> ''
UNION ALL
SELECT ad_id, 'deleted', '', last_date FROM current_ads ANTI JOIN ad_catalog USING (ad_id)
UNION ALL
SELECT ad_id, 'never_loaded', '', NULL FROM ad_catalog ANTI JOIN current_ads USING (ad_id)
