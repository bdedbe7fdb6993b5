-- uses: typed_staging
WITH staged AS (
    SELECT DISTINCT ON (ad_id, date) *, count(*) OVER (PARTITION BY ad_id, date) AS variants
    FROM (SELECT DISTINCT * FROM typed_staging)
    WHERE ad_id IS NOT NULL AND date IS NOT NULL
), compared AS (
    SELECT ad_id, date, variants, count(h.date) AS history_rows,
           sum(coalesce(s.cost, 0) - coalesce(h.cost, 0)) AS cost_change,
           concat_ws(
               ',',
               if(bool_or(s.ad_name IS DISTINCT FROM h.ad_name), 'ad_name', NULL),
               if(bool_or(s.campaign_id IS DISTINCT FROM h.campaign_id), 'campaign_id', NULL),
               if(bool_or(s.campaign_name IS DISTINCT FROM h.campaign_name), 'campaign_name', NULL),
               if(bool_or(s.campaign_group_id IS DISTINCT FROM h.campaign_group_id),
                  'campaign_group_id', NULL),
               if(bool_or(s.campaign_group_name IS DISTINCT FROM h.campaign_group_name),
                  'campaign_group_name', NULL),
               if(bool_or(s.goalType IS DISTINCT FROM h.goalType), 'goalType', NULL),
               if(bool_or(s.clicks IS DISTINCT FROM h.clicks), 'clicks', NULL),
               if(bool_or(s.clickConversions IS DISTINCT FROM h.clickConversions),
                  'clickConversions', NULL),
               if(bool_or(s.engagements IS DISTINCT FROM h.engagements), 'engagements', NULL),
               if(bool_or(s.videoStarts IS DISTINCT FROM h.videoStarts), 'videoStarts', NULL),
               if(bool_or(s.videoQ1Playbacks IS DISTINCT FROM h.videoQ1Playbacks),
                  'videoQ1Playbacks', NULL),
               if(bool_or(s.videoQ2Playbacks IS DISTINCT FROM h.videoQ2Playbacks),
                  'videoQ2Playbacks', NULL),
               if(bool_or(s.videoQ3Playbacks IS DISTINCT FROM h.videoQ3Playbacks),
                  'videoQ3Playbacks', NULL),
               if(bool_or(s.videoCompletions IS DISTINCT FROM h.videoCompletions),
                  'videoCompletions', NULL),
               if(bool_or(s.impressions IS DISTINCT FROM h.impressions), 'impressions', NULL),
               if(bool_or(s.frequency IS DISTINCT FROM h.frequency), 'frequency', NULL),
               if(bool_or(s.cost IS DISTINCT FROM h.cost), 'cost', NULL)
           ) AS differing
    FROM staged s LEFT JOIN ad_history h USING (ad_id, date)
    GROUP BY ad_id, date, variants
)
SELECT ad_id, date,
       CASE WHEN variants > 1 THEN 'reject'
            WHEN history_rows = 0 THEN 'insert'
            WHEN differing <> '' THEN 'update'
            ELSE 'unchanged' END AS action,
       history_rows,
       if(action = 'update', differing, '') AS changed_columns,
       if(action = 'reject', 0, cost_change) AS cost_change_cents
FROM compared
