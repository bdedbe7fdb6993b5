WITH tested AS (
    SELECT ad_id, date, cost,
           least(*COLUMNS('^(click.*|engagements|video.*|impressions)$')) < 0 AS negative_counter,
           cost < 0 AS negative_cost,
           cost > 0 AND impressions = 0 AS cost_without_impressions,
           clicks > impressions AS more_clicks_than_impressions,
           impressions > 0 AND frequency < 1 AS frequency_below_one,
           videoQ1Playbacks > videoStarts OR videoQ2Playbacks > videoQ1Playbacks
               OR videoQ3Playbacks > videoQ2Playbacks
               OR videoCompletions > videoQ3Playbacks AS video_plays_rise
    FROM ad_history
)
SELECT date_trunc('month', date)::DATE AS month_start, rule,
       count(*) AS num_rows, count(DISTINCT ad_id) AS num_ads,
       min(date) AS first_date, max(date) AS last_date, sum(cost) AS cost_cents
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (ad_id, date, cost)) INTO NAME rule VALUE broken)
WHERE broken
GROUP BY month_start, rule
