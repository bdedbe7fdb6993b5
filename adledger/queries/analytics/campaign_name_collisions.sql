SELECT campaign_group_name, campaign_name,
       count(DISTINCT date) AS days_merged,
       count(DISTINCT campaign_id) AS num_campaigns,
       count(DISTINCT campaign_group_id) AS num_campaign_groups,
       sum(cost) AS total_cost_cents
FROM (
    SELECT * FROM ad_history
    WHERE campaign_id IS NOT NULL AND date IS NOT NULL
    QUALIFY count(DISTINCT campaign_id)
        OVER (PARTITION BY campaign_group_name, campaign_name, date) > 1
)
GROUP BY campaign_group_name, campaign_name
