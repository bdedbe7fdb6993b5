-- uses: sound_records runs listed
SELECT run_id, advertiser_id, is_listed AS listed,
       count(*) AS records,
       count(*) FILTER (NOT in_window) AS outside_window,
       count(*) FILTER (is_listed AND in_window) AS kept,
       coalesce(sum(cost) FILTER (NOT (is_listed AND in_window)), 0) AS dropped_cost_cents
FROM (
    SELECT run_id, advertiser_id, cost,
           l.run_id IS NOT NULL AS is_listed, date BETWEEN date_from AND date_to AS in_window
    FROM sound_records
    JOIN runs USING (run_id)
    LEFT JOIN listed l USING (run_id, advertiser_id)
)
GROUP BY run_id, advertiser_id, is_listed
