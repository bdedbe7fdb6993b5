-- uses: sound_records
SELECT campaign_id, advertiser_id, advertiser_name, goalType, first_goal_type,
       CASE WHEN goalType IS NULL OR first_goal_type IS NULL THEN 'unset'
            WHEN goalType = first_goal_type THEN 'same'
            ELSE 'differs' END AS verdict
FROM sound_records
WHERE campaign_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY campaign_id ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1
