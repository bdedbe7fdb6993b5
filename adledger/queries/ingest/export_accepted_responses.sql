-- uses: records
SELECT response_id, run_id,
       count(*) AS record_count, count(DISTINCT ad_id) AS num_ads, sum(cost) AS total_cost_cents
FROM records
GROUP BY response_id, run_id
