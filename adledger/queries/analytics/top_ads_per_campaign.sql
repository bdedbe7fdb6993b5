SELECT campaign_id,
       (row_number() OVER (campaign ORDER BY sum(cost) DESC NULLS LAST, ad_id))::INT AS ad_rank,
       ad_id,
       sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks,
       sum(cost) AS total_cost_cents,
       total_clicks / nullif(total_impressions, 0) AS ctr,
       sum(cost) / nullif(sum(sum(cost)) OVER campaign, 0) AS cost_share
FROM ad_history
WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL
GROUP BY campaign_id, ad_id
WINDOW campaign AS (PARTITION BY campaign_id)
QUALIFY ad_rank <= 3
