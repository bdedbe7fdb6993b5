-- uses: responses
-- Each response once for every advertiser that its request named.
SELECT response_id, run_id, unnest(list_distinct(advertiser_ids)) AS advertiser_id,
       date_from, date_to, status, record_count
FROM responses
