SELECT 'ad_staging' AS table_name, min(date) AS earliest_date, max(date) AS latest_date,
       count(DISTINCT date) AS days_of_data, count(*) AS total_rows,
       count(DISTINCT campaign_group_id) AS num_campaign_groups,
       count(DISTINCT campaign_id) AS num_campaigns, count(DISTINCT ad_id) AS num_ads
FROM ad_staging
UNION ALL
SELECT 'ad_history' AS table_name, min(date) AS earliest_date, max(date) AS latest_date,
       count(DISTINCT date) AS days_of_data, count(*) AS total_rows,
       count(DISTINCT campaign_group_id) AS num_campaign_groups,
       count(DISTINCT campaign_id) AS num_campaigns, count(DISTINCT ad_id) AS num_ads
FROM ad_history
