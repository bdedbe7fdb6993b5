SELECT event_type,
       (make_timestamp(epoch_us(received_at))::DATE
           - make_timestamp(epoch_us(event_ts))::DATE)::INT AS delay_days,
       count(*) AS events,
       coalesce(sum(cost), 0) AS cost_cents,
       sum(count(*)) OVER (PARTITION BY event_type ORDER BY delay_days)
           / sum(count(*)) OVER (PARTITION BY event_type) AS share_arrived
FROM (SELECT DISTINCT * FROM delivery_events WHERE event_ts IS NOT NULL)
GROUP BY event_type, delay_days
