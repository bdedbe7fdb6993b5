-- Advertiser listings with their entries, which are null unless the listing is usable.
SELECT listing_id, run_id, fetched_at,
       CASE WHEN http_status < 400 AND json_type(edges) = 'ARRAY' THEN edges::JSON[] END AS entries
FROM (
    SELECT *, json_extract(TRY_CAST(body AS JSON), '$.data.advertisers.edges') AS edges
    FROM advertiser_listings
)
