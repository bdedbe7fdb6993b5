-- uses: listed sound_records
SELECT run_id, coalesce(COLUMNS(* EXCLUDE (run_id)), 0)::BIGINT
FROM (SELECT run_id FROM sync_requests)
LEFT JOIN (SELECT run_id, count(*) AS advertisers FROM listed GROUP BY run_id) USING (run_id)
LEFT JOIN (
    SELECT run_id,
           count(*) FILTER (status = 'ok') AS ok_responses,
           count(*) FILTER (status = 'empty') AS empty_responses,
           count(*) FILTER (status = 'invalid') AS invalid_responses,
           count(*) FILTER (status = 'failed') AS failed_responses,
           sum(record_count) AS records
    FROM responses
    GROUP BY run_id
) USING (run_id)
LEFT JOIN (
    SELECT run_id, count(*) AS sound_records, count(DISTINCT (ad_id, date)) AS distinct_keys
    FROM sound_records
    GROUP BY run_id
) USING (run_id)
LEFT JOIN (
    SELECT run_id, max(record_count) AS largest_response FROM responses GROUP BY run_id
) USING (run_id)
