-- uses: records
SELECT response_id, position, run_id, reason, ad_id, date_text FROM records WHERE reason IS NOT NULL
