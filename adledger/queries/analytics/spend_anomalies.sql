WITH judged AS (
    SELECT campaign_id, date, sum(cost) AS cost_cents,
           count(*) OVER baseline AS baseline_days,
           median(sum(cost)) OVER baseline AS median_cents
    FROM ad_history
    WHERE campaign_id IS NOT NULL AND date IS NOT NULL AND cost IS NOT NULL
    GROUP BY campaign_id, date
    WINDOW baseline AS (
        PARTITION BY campaign_id ORDER BY date
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT *, if(cost_cents > median_cents, 'spike', 'drop') AS kind
FROM judged
WHERE baseline_days >= 14 AND median_cents > 0
  AND (cost_cents > 3 * median_cents OR 3 * cost_cents < median_cents)
