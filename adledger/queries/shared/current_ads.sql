-- Each ad as last loaded, with the days that it has rows for.
SELECT ad_id, ad_name, campaign_id, campaign_name, campaign_group_id, campaign_group_name, goalType,
       min(date) OVER ad AS first_date,
       max(date) OVER ad AS last_date,
       count(DISTINCT date) OVER ad AS days_of_data
FROM ad_history
WHERE ad_id IS NOT NULL AND date IS NOT NULL
WINDOW ad AS (PARTITION BY ad_id)
QUALIFY row_number() OVER (
    ad ORDER BY _loaded_at DESC, date DESC, ad_name DESC NULLS LAST, campaign_id DESC NULLS LAST,
                campaign_name DESC NULLS LAST, campaign_group_id DESC NULLS LAST,
                campaign_group_name DESC NULLS LAST, goalType DESC NULLS LAST
) = 1
