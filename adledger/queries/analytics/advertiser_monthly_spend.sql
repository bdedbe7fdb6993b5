WITH spend AS (
    SELECT campaign.campaignGroup.advertiser.id AS advertiser_id,
           date_trunc('month', date)::DATE AS month_start,
           count(DISTINCT ad_id) AS num_ads,
           coalesce(sum(cost), 0) AS total_cost_cents
    FROM ad_history LEFT JOIN ad_catalog USING (ad_id)
    WHERE date IS NOT NULL
    GROUP BY advertiser_id, month_start
)
SELECT s.*,
       s.total_cost_cents
           / nullif(sum(s.total_cost_cents) OVER (PARTITION BY s.month_start), 0) AS share_of_month,
       s.total_cost_cents - p.total_cost_cents AS change_cents
FROM spend s
LEFT JOIN spend p
       ON p.advertiser_id IS NOT DISTINCT FROM s.advertiser_id
      AND p.month_start + INTERVAL 1 MONTH = s.month_start
