-- uses: listing_entries
SELECT listing_id, position, run_id, advertiser_id FROM listing_entries
