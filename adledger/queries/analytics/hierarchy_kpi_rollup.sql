SELECT date_trunc('month', date)::DATE AS month_start,
       CASE grouping(campaign_group_id, campaign_id, ad_id)
            WHEN 0 THEN 'ad' WHEN 1 THEN 'campaign' WHEN 3 THEN 'group' ELSE 'total' END AS grain,
       campaign_group_id, campaign_id, ad_id,
       count(DISTINCT ad_id) AS num_ads,
       sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks,
       sum(cost) AS total_cost_cents,
       total_clicks / nullif(total_impressions, 0) AS ctr,
       total_cost_cents / nullif(total_clicks, 0) / 100 AS cpc_dollars,
       total_cost_cents / nullif(total_impressions, 0) * 10 AS cpm_dollars
FROM ad_history
WHERE date IS NOT NULL
GROUP BY month_start, ROLLUP (campaign_group_id, campaign_id, ad_id)
