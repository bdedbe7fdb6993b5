-- uses: typed_staging
SELECT table_name, ad_id, date,
       CASE WHEN ad_id IS NULL OR date IS NULL THEN 'null_key'
            WHEN count(*) = 1 THEN 'identical'
            ELSE 'conflicting' END AS problem,
       sum(copies)::BIGINT AS num_rows,
       count(*) AS num_variants
FROM (
    SELECT 'ad_staging' AS table_name, *, count(*) AS copies FROM typed_staging GROUP BY ALL
    UNION ALL
    SELECT 'ad_history', *, count(*) FROM ad_history GROUP BY ALL
)
GROUP BY table_name, ad_id, date
HAVING ad_id IS NULL OR date IS NULL OR sum(copies) > 1
