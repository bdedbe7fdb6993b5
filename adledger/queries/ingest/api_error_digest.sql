-- uses: responses
SELECT run_id, element ->> '$.message' AS message,
       count(*) AS num_errors,
       count(DISTINCT response_id) AS num_responses,
       count(DISTINCT response_id) FILTER (status = 'ok') AS ok_responses,
       min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM (
    SELECT run_id, response_id, status, fetched_at,
           unnest(json_extract(document, '$.errors[*]')) AS element
    FROM responses
)
GROUP BY run_id, message
