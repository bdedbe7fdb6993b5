-- uses: event_ad_days
WITH reported AS (
    SELECT date, list(DISTINCT ad_id) AS ads,
           coalesce(sum(COLUMNS('^(impressions|clicks|cost)$')), 0) AS "\0"
    FROM ad_history WHERE ad_id IS NOT NULL AND date IS NOT NULL GROUP BY date
), counted AS (
    SELECT date, list(ad_id) AS ads, sum(COLUMNS('^(impressions|clicks|cost)$')) AS "\0"
    FROM event_ad_days GROUP BY date
)
SELECT date,
       coalesce(len(r.ads), 0) AS reported_ads,
       coalesce(len(c.ads), 0) AS counted_ads,
       coalesce(len(list_intersect(r.ads, c.ads)), 0) AS ads_in_both,
       coalesce(r.impressions, 0)::BIGINT AS reported_impressions,
       coalesce(c.impressions, 0)::BIGINT AS counted_impressions,
       coalesce(r.clicks, 0)::BIGINT AS reported_clicks,
       coalesce(c.clicks, 0)::BIGINT AS counted_clicks,
       coalesce(r.cost, 0) AS reported_cost,
       coalesce(c.cost, 0) AS counted_cost,
       (counted_impressions - r.impressions) / nullif(r.impressions, 0) AS impression_gap,
       CASE WHEN r.ads IS NULL THEN 'history' WHEN c.ads IS NULL THEN 'events' END AS missing_side
FROM reported r FULL JOIN counted c USING (date)
