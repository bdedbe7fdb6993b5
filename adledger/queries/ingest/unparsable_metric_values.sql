-- uses: received_records
WITH texts AS (
    SELECT run_id, metric, text,
           regexp_extract(
               text, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
           ) AS digits
    FROM received_records UNPIVOT (text FOR metric IN (
        clicks, clickConversions, engagements, videoStarts, videoQ1Playbacks, videoQ2Playbacks,
        videoQ3Playbacks, videoCompletions, impressions, frequency, cost
    ))
)
SELECT run_id, metric, regexp_replace(text, '[0-9]+', '9', 'g') AS shape,
       count(*) AS records, min(text) AS example
FROM texts
WHERE CASE WHEN metric IN ('frequency', 'cost')
           THEN isfinite(TRY_CAST(digits AS DOUBLE)) IS NOT TRUE
           ELSE TRY_CAST(TRY_CAST(digits AS DECIMAL(38, 18)) AS BIGINT) IS NULL END
GROUP BY run_id, metric, shape
