-- uses: listed runs answers
-- Per advertiser, the stretches of days that a run wanted and no answer covered.
WITH missing AS (
    SELECT advertiser_id, unnest(generate_series(date_from, date_to, INTERVAL 1 DAY))::DATE AS day
    FROM listed JOIN runs USING (run_id)
    EXCEPT
    SELECT advertiser_id, unnest(generate_series(date_from, date_to, INTERVAL 1 DAY))::DATE
    FROM answers
    WHERE status IN ('ok', 'empty')
)
SELECT advertiser_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY advertiser_id ORDER BY day))::INT AS stretch
    FROM missing
)
GROUP BY advertiser_id, stretch
