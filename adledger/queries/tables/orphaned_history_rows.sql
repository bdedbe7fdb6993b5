SELECT ad_id, date, count(*) AS history_rows, sum(cost) AS cost_cents,
       EXISTS (SELECT 1 FROM ad_staging WHERE ad_id = h.ad_id) AS ad_still_staged
FROM ad_history h ANTI JOIN ad_staging USING (ad_id, date)
WHERE ad_id IS NOT NULL
  AND date BETWEEN (SELECT min(date) FROM ad_staging) AND (SELECT max(date) FROM ad_staging)
GROUP BY ad_id, date
