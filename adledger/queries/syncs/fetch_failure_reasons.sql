-- uses: walked_pages
SELECT kind, run_id, account_id, advertiser_id,
       count(size) OVER walk AS good_pages,
       coalesce(sum(size) OVER walk, 0)::BIGINT AS elements,
       after_cursor AS last_cursor, reason, http_status, error,
       CASE WHEN reason = 'http_error' THEN body END AS error_body
FROM walked_pages
WINDOW walk AS (PARTITION BY kind, run_id, account_id, advertiser_id)
QUALIFY reason IS NOT NULL
