-- uses: sound_records
SELECT run_id, date, count(*) AS records, count(DISTINCT response_id) AS responses,
       count(DISTINCT ad_id) AS num_ads, sum(cost) AS total_cost_cents
FROM sound_records
GROUP BY run_id, date
