-- uses: staged_records
SELECT * EXCLUDE (run_no, place) FROM staged_records WHERE run_no = (SELECT max(run_no) FROM runs)
