WITH texts AS (
    SELECT metric, text
    FROM ad_staging UNPIVOT INCLUDE NULLS (text FOR metric IN (
        clicks, clickConversions, engagements, videoStarts, videoQ1Playbacks, videoQ2Playbacks,
        videoQ3Playbacks, videoCompletions, impressions, frequency, cost
    ))
), judged AS (
    SELECT *,
           regexp_extract(
               text, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
           ) AS digits,
           metric NOT IN ('frequency', 'cost') AS is_counter,
           TRY_CAST(digits AS DECIMAL(38, 18)) AS exact,
           CASE WHEN is_counter THEN TRY_CAST(exact AS BIGINT) IS NOT NULL
                ELSE coalesce(isfinite(TRY_CAST(digits AS DOUBLE)), false) END AS is_numeric
    FROM texts
)
SELECT metric,
       count(is_numeric) - count(text) AS null_values,
       count(*) FILTER (is_numeric) AS numeric_values,
       count(text) FILTER (NOT is_numeric) AS rejected_values,
       count(*) FILTER (is_numeric AND is_counter AND exact <> floor(exact)) AS rounded_values,
       min(text) FILTER (NOT is_numeric) AS least_rejected,
       rejected_values = 0 AS passes
FROM unnest([
    'clicks', 'clickConversions', 'engagements', 'videoStarts', 'videoQ1Playbacks',
    'videoQ2Playbacks', 'videoQ3Playbacks', 'videoCompletions', 'impressions', 'frequency', 'cost'
]) AS metrics(metric)
LEFT JOIN judged USING (metric)
GROUP BY metric
