-- uses: responses
SELECT response_id, run_id, status, record_count FROM responses
