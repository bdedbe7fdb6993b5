-- uses: gaps
-- Holds while no gap is shared by more advertisers than fit into one shard.
SELECT gap_start AS date_from, gap_end AS date_to,
       count(*)::INT AS num_advertisers,
       to_json(list(advertiser_id ORDER BY advertiser_id))::VARCHAR AS advertiser_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY gap_start, gap_end ORDER BY advertiser_id) AS place
    FROM gaps
)
GROUP BY gap_start, gap_end, ceil(place / 100)
