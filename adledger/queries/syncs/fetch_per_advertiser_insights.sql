-- uses: runs listed answers
SELECT run_id, advertiser_id,
       CASE WHEN bool_or(status = 'ok') THEN 'ok'
            WHEN bool_or(status = 'empty') THEN 'empty'
            WHEN bool_or(status = 'invalid') THEN 'invalid'
            ELSE 'failed' END AS outcome,
       count(response_id) AS responses,
       coalesce(sum(record_count), 0)::BIGINT AS records
FROM listed
JOIN runs USING (run_id)
LEFT JOIN answers USING (run_id, advertiser_id)
WHERE NOT use_bulk
GROUP BY run_id, advertiser_id
