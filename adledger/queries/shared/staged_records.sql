-- uses: sound_records runs listed
-- The fact rows that each run stages, with its run_no and their place in fetch order.
SELECT s.* EXCLUDE (response_id, position, run_id, fetched_at,
                    advertiser_id, advertiser_name, first_goal_type),
       requested_at AS _loaded_at, 'ads_graphql_api' AS _source,
       run_no, row_number() OVER (ORDER BY run_no, fetched_at, response_id, position) AS place
FROM sound_records s
JOIN runs USING (run_id)
JOIN listed USING (run_id, advertiser_id)
WHERE date BETWEEN date_from AND date_to
