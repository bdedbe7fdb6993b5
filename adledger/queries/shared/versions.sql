-- Each key's version in each archived batch, with its age in days.
SELECT *, (make_timestamp(epoch_us(_loaded_at))::DATE - date)::INT AS age_days
FROM load_archive
WHERE ad_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ad_id, date, _loaded_at ORDER BY archive_id DESC) = 1
