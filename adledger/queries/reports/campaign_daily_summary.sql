SELECT date, campaign_group_name, campaign_name,
       count(DISTINCT ad_id) AS num_ads,
       sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks,
       sum(cost) AS total_cost_cents,
       total_cost_cents / 100 AS total_cost_dollars,
       total_clicks / nullif(total_impressions, 0) AS ctr,
       total_cost_cents / nullif(total_clicks, 0) / 100 AS cpc_dollars,
       total_cost_cents / nullif(total_impressions, 0) * 10 AS cpm_dollars
FROM ad_history
GROUP BY date, campaign_group_name, campaign_name
