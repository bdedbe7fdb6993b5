-- uses: received_records
SELECT run_id, metric,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS records,
       metric IN ('clicks', 'clickConversions', 'engagements', 'videoStarts', 'videoQ1Playbacks',
                  'videoQ2Playbacks', 'videoQ3Playbacks', 'videoCompletions', 'impressions',
                  'frequency', 'cost') AS known_metric
FROM (
    SELECT run_id, unnest(json_keys(metrics)) AS metric, unnest(json_type(metrics, '$.*')) AS kind
    FROM received_records
)
GROUP BY ALL
