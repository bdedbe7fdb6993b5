SELECT _loaded_at, count(*) OVER (PARTITION BY _loaded_at) AS batch_rows,
       date, ad_name, campaign_name, impressions, clicks, cost
FROM load_archive
QUALIFY row_number() OVER (PARTITION BY _loaded_at ORDER BY archive_id) = 1
