-- uses: version_pairs
SELECT * EXCLUDE (age_days, restated) FROM version_pairs WHERE restated
