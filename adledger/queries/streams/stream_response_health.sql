-- uses: responses
SELECT fetched_at - to_microseconds(epoch_us(fetched_at) % 3600000000) AS hour_start,
       count(*) FILTER (status = 'ok') AS ok_responses,
       count(*) FILTER (status = 'empty') AS empty_responses,
       count(*) FILTER (status = 'invalid') AS invalid_responses,
       count(*) FILTER (status = 'failed') AS failed_responses,
       sum(record_count)::BIGINT AS records,
       (invalid_responses + failed_responses) / count(*) AS bad_share
FROM responses
GROUP BY hour_start
