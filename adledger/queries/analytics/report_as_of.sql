-- uses: latest_versions
WITH known AS (
    SELECT * FROM versions
    WHERE epoch_us(_loaded_at) <= epoch_us(TIMESTAMP '2024-05-11 00:00:00')
    QUALIFY row_number() OVER (PARTITION BY ad_id, date ORDER BY _loaded_at DESC) = 1
)
SELECT date, k.campaign_id, count(*) AS num_ads,
       sum(k.cost) AS cost_then_cents,
       sum(l.cost) AS cost_now_cents,
       sum(k.clickConversions)::BIGINT AS conversions_then,
       sum(l.clickConversions)::BIGINT AS conversions_now
FROM known k JOIN latest_versions l USING (ad_id, date)
GROUP BY date, k.campaign_id
