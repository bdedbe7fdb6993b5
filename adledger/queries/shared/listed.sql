-- uses: listing_entries
-- The advertisers that each run lists.
SELECT DISTINCT run_id, advertiser_id FROM listing_entries WHERE advertiser_id IS NOT NULL
