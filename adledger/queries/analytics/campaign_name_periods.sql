WITH daily AS (
    SELECT campaign_id, date, campaign_name
    FROM ad_history
    WHERE campaign_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, date ORDER BY _loaded_at DESC, campaign_name DESC NULLS LAST
    ) = 1
), stretches AS (
    SELECT *,
           row_number() OVER (PARTITION BY campaign_id ORDER BY date)
               - row_number() OVER (PARTITION BY campaign_id, campaign_name ORDER BY date) AS shift
    FROM daily
)
SELECT campaign_id,
       (row_number() OVER (PARTITION BY campaign_id ORDER BY min(date)))::INT AS period_no,
       campaign_name, min(date) AS first_date, max(date) AS last_date, count(*) AS days_of_data
FROM stretches
GROUP BY campaign_id, campaign_name, shift
