SELECT cost AS total_cost_cents,
       cost / 100 AS total_cost_dollars,
       impressions AS total_impressions,
       clicks AS total_clicks,
       clickConversions AS total_conversions,
       format('{:,}', printf('%.0f', cost)::BIGINT) AS cost_cents_text,
       format('{:,.2f}', cost / 100) AS cost_dollars_text,
       format('{:,}', printf('%.0f', impressions)::BIGINT) AS impressions_text,
       format('{:,}', printf('%.0f', clicks)::BIGINT) AS clicks_text,
       format('{:,}', printf('%.0f', clickConversions)::BIGINT) AS conversions_text
FROM (
    SELECT coalesce(sum(TRY_CAST(regexp_extract(
               COLUMNS('^(cost|impressions|clicks|clickConversions)$'),
               '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
           ) AS DOUBLE)), 0) AS "\0"
    FROM ad_staging
)
