SELECT d.campaign_id, d.date,
       count(DISTINCT h.date) AS days_of_data,
       count(DISTINCT ad_id) AS num_ads,
       sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks,
       sum(cost) AS total_cost_cents,
       total_clicks / nullif(total_impressions, 0) AS ctr,
       total_cost_cents / nullif(total_clicks, 0) / 100 AS cpc_dollars,
       total_cost_cents / nullif(total_impressions, 0) * 10 AS cpm_dollars
FROM (SELECT DISTINCT campaign_id, date FROM ad_history) d
JOIN ad_history h ON h.campaign_id = d.campaign_id AND h.date BETWEEN d.date - 30 AND d.date
GROUP BY d.campaign_id, d.date
