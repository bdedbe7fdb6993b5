SELECT date_trunc('month', date)::DATE AS month_start, goalType,
       count(DISTINCT campaign_id) AS num_campaigns,
       sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks,
       sum(cost) AS total_cost_cents,
       sum(clickConversions)::BIGINT AS total_conversions,
       sum(engagements)::BIGINT AS total_engagements,
       total_conversions / nullif(total_clicks, 0) AS conversion_rate,
       total_engagements / nullif(total_impressions, 0) AS engagement_rate,
       total_cost_cents / nullif(total_conversions, 0) / 100 AS cpa_dollars
FROM ad_history
WHERE date IS NOT NULL
GROUP BY month_start, goalType
