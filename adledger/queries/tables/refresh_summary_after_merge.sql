-- uses: merged_history
SELECT date, campaign_group_name, campaign_name,
       count(DISTINCT ad_id) AS num_ads,
       sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks,
       sum(cost) AS total_cost_cents
FROM merged_history
GROUP BY date, campaign_group_name, campaign_name
