-- uses: runs listed
WITH pairs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_no) AS previous_run_id
    FROM runs SEMI JOIN listed USING (run_id)
    QUALIFY previous_run_id IS NOT NULL
), earlier AS (
    SELECT pairs.*, advertiser_id FROM pairs JOIN listed ON listed.run_id = previous_run_id
), later AS (
    SELECT pairs.*, advertiser_id FROM pairs JOIN listed USING (run_id)
)
SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'dropped' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
