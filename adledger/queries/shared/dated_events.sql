-- Each event with an ad and a time, once, with the days on which it happened and arrived.
SELECT DISTINCT *,
       make_timestamp(epoch_us(event_ts))::DATE AS date,
       make_timestamp(epoch_us(received_at))::DATE AS received_on
FROM delivery_events
WHERE ad_id IS NOT NULL AND event_ts IS NOT NULL
