-- uses: versions
WITH counted AS (
    SELECT * FROM versions WHERE clickConversions IS NOT NULL AND age_days >= 0
), latest AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY ad_id, date ORDER BY _loaded_at DESC) = 1
), factors AS (
    SELECT c.age_days, sum(l.clickConversions) / nullif(sum(c.clickConversions), 0) AS factor
    FROM counted c JOIN latest l USING (ad_id, date)
    WHERE l.age_days >= 14
    GROUP BY c.age_days
)
SELECT ad_id, date, age_days, clickConversions AS reported_conversions,
       coalesce(factor, 1) AS growth_factor,
       clickConversions * growth_factor AS expected_conversions
FROM latest LEFT JOIN factors USING (age_days)
WHERE age_days < 14
