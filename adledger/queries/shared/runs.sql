-- Sync requests with their defaults and windows; run_no counts them in run order.
SELECT *, date_to - days_back AS date_from
FROM (
    SELECT run_id, requested_at, project_id,
           coalesce(days_back, 30) AS days_back,
           coalesce(use_bulk, true) AS use_bulk,
           coalesce(dataset_id, 'raw_ads') AS dataset_id,
           make_timestamp(epoch_us(requested_at))::DATE AS date_to,
           row_number() OVER (ORDER BY requested_at, run_id) AS run_no
    FROM sync_requests
)
