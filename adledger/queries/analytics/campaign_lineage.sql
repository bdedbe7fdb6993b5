WITH RECURSIVE homes AS (
    SELECT DISTINCT ad_id, campaign_id FROM ad_history WHERE campaign_id IS NOT NULL
), reached(campaign_id, relative_id) AS (
    SELECT campaign_id, campaign_id FROM homes
    UNION
    SELECT reached.campaign_id, onward.campaign_id
    FROM reached
    JOIN homes here ON here.campaign_id = reached.relative_id
    JOIN homes onward ON onward.ad_id = here.ad_id
)
SELECT campaign_id, family_id,
       count(*) OVER (PARTITION BY family_id) AS family_size,
       sum(cost) OVER (PARTITION BY family_id) AS family_cost_cents
FROM (SELECT campaign_id, min(relative_id) AS family_id FROM reached GROUP BY campaign_id)
JOIN (SELECT campaign_id, sum(cost) AS cost FROM ad_history GROUP BY ALL) USING (campaign_id)
