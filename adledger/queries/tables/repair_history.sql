SELECT DISTINCT ON (ad_id, date) *
FROM ad_history
WHERE ad_id IS NOT NULL AND date IS NOT NULL
ORDER BY _loaded_at DESC, COLUMNS(* EXCLUDE (ad_id, date, _loaded_at)) DESC NULLS LAST
