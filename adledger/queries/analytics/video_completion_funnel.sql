SELECT campaign_id,
       sum(videoStarts)::BIGINT AS starts,
       sum(videoQ1Playbacks)::BIGINT AS q1_plays,
       sum(videoQ2Playbacks)::BIGINT AS q2_plays,
       sum(videoQ3Playbacks)::BIGINT AS q3_plays,
       sum(videoCompletions)::BIGINT AS completions,
       q1_plays / nullif(starts, 0) AS q1_rate,
       q2_plays / nullif(starts, 0) AS q2_rate,
       q3_plays / nullif(starts, 0) AS q3_rate,
       completions / nullif(starts, 0) AS completion_rate,
       sum(cost) / nullif(completions, 0) / 100 AS cost_per_completion_dollars
FROM ad_history
WHERE COLUMNS('^video') IS NOT NULL
GROUP BY campaign_id
