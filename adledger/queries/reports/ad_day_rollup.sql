-- uses: event_ad_days
SELECT * FROM event_ad_days
