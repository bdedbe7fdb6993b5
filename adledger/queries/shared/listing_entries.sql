-- uses: listings
-- Every entry of every usable listing.
SELECT listing_id, run_id, fetched_at,
       (generate_subscripts(entries, 1) - 1)::INT AS position,
       json_extract_string(unnest(entries), '$.node.id') AS advertiser_id
FROM listings
