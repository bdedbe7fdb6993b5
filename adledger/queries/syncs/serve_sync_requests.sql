-- uses: staged_records
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM staged_records s WHERE s.run_no = r.run_no) AS records_synced,
           (SELECT count(entries) FROM listings l WHERE l.run_id = r.run_id) AS usable,
           (SELECT count(*) FROM listings l WHERE l.run_id = r.run_id) AS all_listings,
           (SELECT count(*) FROM responses a WHERE a.run_id = r.run_id) AS all_responses,
           (SELECT count(*) FROM responses a
            WHERE a.run_id = r.run_id AND status IN ('failed', 'invalid')) AS bad
    FROM runs r
), first_syncs AS (
    SELECT min(run_no) AS run_no
    FROM staged_records JOIN runs USING (run_no)
    GROUP BY project_id, dataset_id, ad_id, date
)
SELECT run_id, project_id, dataset_id, days_back, use_bulk, date_from, date_to,
       CASE WHEN usable = 0 OR (all_responses > 0 AND bad = all_responses) THEN 'error'
            WHEN usable < all_listings OR bad > 0 THEN 'partial'
            ELSE 'success' END AS status,
       records_synced,
       records_synced > 0 AS merged,
       coalesce(last_value(nullif(records_synced, 0) IGNORE NULLS) OVER so_far, 0) AS staging_rows,
       coalesce(sum(new_keys) OVER so_far, 0)::BIGINT AS history_keys,
       CASE WHEN usable = 0 THEN 'No usable advertiser listing; nothing was synced.'
            ELSE format(
                'Records synced: {}; quarantined: {}. Bad responses: {}; unusable listings: {}.',
                records_synced, coalesce(unsound, 0), bad, all_listings - usable
            ) END AS message
FROM counted
LEFT JOIN (SELECT run_no, count(*) AS new_keys FROM first_syncs GROUP BY run_no) USING (run_no)
LEFT JOIN (SELECT run_id, count(reason) AS unsound FROM records GROUP BY run_id) USING (run_id)
WINDOW so_far AS (PARTITION BY project_id, dataset_id ORDER BY run_no)
