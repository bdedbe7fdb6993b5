-- uses: merged_history
SELECT * FROM merged_history
