SELECT * FROM ad_history
UNION ALL BY NAME
SELECT * EXCLUDE (archive_id) FROM load_archive
