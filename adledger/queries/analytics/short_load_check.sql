-- uses: versions
WITH batches AS (
    SELECT _loaded_at, lag(_loaded_at) OVER (ORDER BY _loaded_at) AS previous_loaded_at,
           min(date) AS first_date, make_timestamp(epoch_us(_loaded_at))::DATE AS last_date
    FROM versions
    GROUP BY _loaded_at
)
SELECT b._loaded_at, b.previous_loaded_at,
       count(*) AS expected_keys,
       count(*) FILTER (later.ad_id IS NULL) AS missing_keys,
       coalesce(sum(earlier.cost) FILTER (later.ad_id IS NULL), 0) AS missing_cost_cents,
       missing_keys / expected_keys AS missing_share
FROM batches b
JOIN versions earlier
    ON earlier._loaded_at = b.previous_loaded_at AND earlier.date BETWEEN first_date AND last_date
LEFT JOIN versions later
    ON later._loaded_at = b._loaded_at AND later.ad_id = earlier.ad_id AND later.date = earlier.date
GROUP BY b._loaded_at, b.previous_loaded_at
