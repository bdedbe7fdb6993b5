-- uses: received_records
-- Every record typed, with the reason why it is not sound, if any.
SELECT response_id, position, run_id, ad_id, ad_name,
       TRY_CAST(regexp_extract(date_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T|$)', 1) AS DATE) AS date,
       campaign_id, campaign_name, campaign_group_id, campaign_group_name, goalType,
       TRY_CAST(TRY_CAST(regexp_extract(
           COLUMNS('^(click.*|engagements|video.*|impressions)$'),
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
       ) AS DECIMAL(38, 18)) AS BIGINT) AS "\0",
       TRY_CAST(regexp_extract(
           COLUMNS('^(frequency|cost)$'),
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
       ) AS DOUBLE) AS "\0",
       advertiser_id, advertiser_name, first_goal_type, fetched_at, date_text,
       CASE WHEN has_parents IS NOT TRUE THEN 'missing_parent'
            WHEN ad_id IS NULL OR date_text IS NULL THEN 'null_key'
            WHEN date IS NULL THEN 'bad_date' END AS reason
FROM received_records
