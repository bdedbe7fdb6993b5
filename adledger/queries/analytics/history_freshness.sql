SELECT date, last_loaded_at,
       max(age) AS age_days,
       count(*) AS num_rows,
       count(*) FILTER (age < 14) AS unsettled_rows,
       coalesce(sum(cost) FILTER (age < 14), 0) AS unsettled_cost_cents,
       count(*) FILTER (_loaded_at < last_loaded_at) AS passed_over_rows,
       coalesce(sum(cost) FILTER (_loaded_at < last_loaded_at), 0) AS passed_over_cost_cents
FROM (
    SELECT *, (make_timestamp(epoch_us(_loaded_at))::DATE - date)::INT AS age,
           max(_loaded_at) OVER (PARTITION BY date) AS last_loaded_at
    FROM ad_history
    WHERE ad_id IS NOT NULL AND date IS NOT NULL
)
GROUP BY date, last_loaded_at
