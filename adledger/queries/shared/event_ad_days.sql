-- uses: dated_events
-- The metrics of each ad and day, from its events.
SELECT ad_id, date,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'click_conversion') AS clickConversions,
       count(*) FILTER (event_type = 'engagement') AS engagements,
       count(*) FILTER (event_type = 'video_start') AS videoStarts,
       count(*) FILTER (event_type = 'video_q1') AS videoQ1Playbacks,
       count(*) FILTER (event_type = 'video_q2') AS videoQ2Playbacks,
       count(*) FILTER (event_type = 'video_q3') AS videoQ3Playbacks,
       count(*) FILTER (event_type = 'video_complete') AS videoCompletions,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(viewer_id) FILTER (event_type = 'impression')
           / nullif(count(DISTINCT viewer_id) FILTER (event_type = 'impression'), 0) AS frequency,
       coalesce(sum(cost), 0) AS cost
FROM dated_events
GROUP BY ad_id, date
