-- uses: listing_entries
SELECT run_id,
       (row_number() OVER (run ORDER BY fetched_at, listing_id, position))::INT AS entry_no,
       advertiser_id,
       greatest(count(*) OVER run - 100, 0) AS left_out
FROM listing_entries
WHERE advertiser_id IS NOT NULL
WINDOW run AS (PARTITION BY run_id)
QUALIFY entry_no <= 100
