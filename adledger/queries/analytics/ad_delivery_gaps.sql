SELECT ad_id, date + 1 AS gap_start, next_date - 1 AS gap_end,
       (next_date - date - 1)::INT AS gap_days
FROM (
    SELECT ad_id, date, lead(date) OVER (PARTITION BY ad_id ORDER BY date) AS next_date
    FROM ad_history
    WHERE ad_id IS NOT NULL AND date IS NOT NULL
)
WHERE next_date - date > 1
