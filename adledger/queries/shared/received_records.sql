-- uses: responses
-- Every record of every ok response, with its values as text.
SELECT response_id, position, run_id, fetched_at, metrics,
       json_type(campaign_group) = 'OBJECT' AND json_type(metrics) = 'OBJECT' AS has_parents,
       ad ->> '$.id' AS ad_id,
       ad ->> '$.name' AS ad_name,
       edge ->> '$.node.attributes.date' AS date_text,
       ad ->> '$.campaign.id' AS campaign_id,
       ad ->> '$.campaign.name' AS campaign_name,
       campaign_group ->> '$.id' AS campaign_group_id,
       campaign_group ->> '$.name' AS campaign_group_name,
       ad ->> '$.campaign.goalType' AS goalType,
       metrics ->> '$.clicks' AS clicks,
       metrics ->> '$.clickConversions' AS clickConversions,
       metrics ->> '$.engagements' AS engagements,
       metrics ->> '$.videoStarts' AS videoStarts,
       metrics ->> '$.videoQ1Playbacks' AS videoQ1Playbacks,
       metrics ->> '$.videoQ2Playbacks' AS videoQ2Playbacks,
       metrics ->> '$.videoQ3Playbacks' AS videoQ3Playbacks,
       metrics ->> '$.videoCompletions' AS videoCompletions,
       metrics ->> '$.impressions' AS impressions,
       metrics ->> '$.frequency' AS frequency,
       metrics ->> '$.cost' AS cost,
       campaign_group ->> '$.advertiser.id' AS advertiser_id,
       campaign_group ->> '$.advertiser.name' AS advertiser_name,
       ad ->> '$.campaign.campaignGoal.goalsConnection.edges[0].node.goalType' AS first_goal_type
FROM (
    SELECT *,
           json_extract(edge, '$.node.attributes.ad') AS ad,
           json_extract(edge, '$.node.attributes.ad.campaign.campaignGroup') AS campaign_group,
           json_extract(edge, '$.node.metrics') AS metrics
    FROM (
        SELECT response_id, run_id, fetched_at,
               unnest(edges::JSON[]) AS edge, unnest(range(record_count))::INT AS position
        FROM responses
        WHERE status = 'ok'
    )
)
