-- Landed responses with their document, status and number of records.
SELECT *, CASE WHEN status = 'ok' THEN json_array_length(edges) ELSE 0 END::BIGINT AS record_count
FROM (
    SELECT *,
           json_extract(document, '$.data.campaignGroupInsight.records.edges') AS edges,
           CASE WHEN http_status IS NULL OR http_status >= 400 OR document IS NULL THEN 'failed'
                WHEN json_type(edges) IS DISTINCT FROM 'ARRAY' THEN 'invalid'
                WHEN json_array_length(edges) = 0 THEN 'empty'
                ELSE 'ok' END AS status
    FROM (SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS document FROM insight_responses)
)
