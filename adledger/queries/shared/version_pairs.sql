-- uses: versions
-- Each version against the one before it.
SELECT v.ad_id, v.date, v._loaded_at, p._loaded_at AS previous_loaded_at,
       coalesce(v.impressions, 0) - coalesce(p.impressions, 0) AS impressions_change,
       coalesce(v.clicks, 0) - coalesce(p.clicks, 0) AS clicks_change,
       coalesce(v.clickConversions, 0) - coalesce(p.clickConversions, 0) AS conversions_change,
       coalesce(v.cost, 0) - coalesce(p.cost, 0) AS cost_change_cents,
       v.age_days,
       v.impressions IS DISTINCT FROM p.impressions OR v.clicks IS DISTINCT FROM p.clicks
           OR v.clickConversions IS DISTINCT FROM p.clickConversions
           OR v.cost IS DISTINCT FROM p.cost AS restated
FROM versions v
ASOF JOIN versions p ON v.ad_id = p.ad_id AND v.date = p.date AND v._loaded_at > p._loaded_at
