-- uses: staged_records
WITH merged AS (
    SELECT run_no, ad_id, date, cost,
           json_array(*COLUMNS(* EXCLUDE (_loaded_at, run_no, place))) AS content
    FROM staged_records
    QUALIFY row_number() OVER (PARTITION BY run_no, ad_id, date ORDER BY place DESC) = 1
), compared AS (
    SELECT run_id,
           content = lag(content) OVER by_run AS same,
           coalesce(cost, 0) - coalesce(lag(cost) OVER by_run, 0) AS cost_change
    FROM merged JOIN runs USING (run_no)
    WINDOW by_run AS (PARTITION BY project_id, dataset_id, ad_id, date ORDER BY run_no)
)
SELECT run_id,
       count(*) FILTER (same IS NULL) AS new_keys,
       count(*) FILTER (NOT same) AS restated_keys,
       count(*) FILTER (same) AS unchanged_keys,
       coalesce(sum(cost_change) FILTER (same IS NULL), 0) AS new_cost_cents,
       coalesce(sum(cost_change) FILTER (NOT same), 0) AS restated_cost_cents
FROM compared
GROUP BY run_id
