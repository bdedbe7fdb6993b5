-- The staged batch with its metrics typed.
SELECT ad_id, ad_name, date, campaign_id, campaign_name, campaign_group_id, campaign_group_name,
       goalType,
       TRY_CAST(TRY_CAST(regexp_extract(
           COLUMNS('^(click.*|engagements|video.*|impressions)$'),
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
       ) AS DECIMAL(38, 18)) AS BIGINT) AS "\0",
       TRY_CAST(regexp_extract(
           COLUMNS('^(frequency|cost)$'),
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
       ) AS DOUBLE) AS "\0",
       _loaded_at, _source
FROM ad_staging
