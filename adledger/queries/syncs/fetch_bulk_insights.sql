-- uses: runs listed answers
WITH landed AS (
    SELECT DISTINCT run_id, response_id, status, record_count
    FROM answers JOIN listed USING (run_id, advertiser_id)
), lost AS (
    SELECT run_id, advertiser_id FROM listed
    EXCEPT
    SELECT run_id, advertiser_id FROM answers WHERE status IN ('ok', 'empty')
)
SELECT run_id,
       (SELECT count(*) FROM listed WHERE run_id = r.run_id) AS advertisers,
       (SELECT count(*) FROM landed WHERE run_id = r.run_id) AS responses,
       (SELECT count(*) FROM landed WHERE run_id = r.run_id AND status = 'ok') AS accepted,
       (SELECT coalesce(sum(record_count), 0)::BIGINT
        FROM landed WHERE run_id = r.run_id) AS records,
       (SELECT count(*) FROM lost WHERE run_id = r.run_id) AS advertisers_lost
FROM runs r
WHERE use_bulk
