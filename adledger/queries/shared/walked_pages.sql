-- Every page that the walk of a recorded request asks for; reason is null if it did not break off.
WITH RECURSIVE recorded AS (
    SELECT *, json_extract(document, path) AS page
    FROM (
        SELECT *, TRY_CAST(body AS JSON) AS document
        FROM (
            SELECT 'listing' AS kind, '$.data.advertisers' AS path, * FROM listing_pages
            UNION ALL BY NAME
            SELECT 'insights' AS kind, '$.data.campaignGroupInsight.records' AS path, *
            FROM insight_pages
        )
    )
    QUALIFY row_number() OVER (
        PARTITION BY kind, run_id, account_id, advertiser_id, after_cursor ORDER BY page_id
    ) = 1
), pages AS MATERIALIZED (
    SELECT kind, run_id, account_id, advertiser_id, after_cursor, http_status, error, body,
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN document IS NULL THEN 'bad_json'
                WHEN json_type(page, '$.edges') IS DISTINCT FROM 'ARRAY' THEN 'invalid'
                ELSE 'good' END AS state,
           CASE WHEN state = 'good' THEN json_array_length(page, '$.edges') END AS size,
           json_extract(page, '$.pageInfo.hasNextPage')::VARCHAR AS has_next,
           CASE WHEN state = 'good' AND has_next = 'true'
                     AND json_type(page, '$.pageInfo.endCursor') = 'VARCHAR'
                THEN json_extract_string(page, '$.pageInfo.endCursor') END AS next_cursor
    FROM recorded
), asked AS (
    SELECT DISTINCT kind, run_id, account_id, advertiser_id,
           NULL::VARCHAR AS after_cursor, []::VARCHAR[] AS sent
    FROM pages
    UNION ALL
    SELECT a.kind, a.run_id, a.account_id, a.advertiser_id,
           next_cursor, list_append(sent, next_cursor)
    FROM asked a JOIN pages p
        ON a.kind = p.kind AND a.run_id = p.run_id AND a.account_id = p.account_id
        AND a.advertiser_id IS NOT DISTINCT FROM p.advertiser_id
        AND a.after_cursor IS NOT DISTINCT FROM p.after_cursor
    WHERE next_cursor IS NOT NULL AND NOT list_contains(sent, next_cursor)
)
SELECT a.* EXCLUDE (sent), http_status, error, body, size,
       CASE WHEN state IS DISTINCT FROM 'good' THEN coalesce(state, 'no_answer')
            WHEN has_next = 'false' THEN NULL
            WHEN next_cursor IS NULL THEN 'no_cursor'
            WHEN list_contains(sent, next_cursor) THEN 'repeated_cursor' END AS reason
FROM asked a LEFT JOIN pages p
    ON a.kind = p.kind AND a.run_id = p.run_id AND a.account_id = p.account_id
    AND a.advertiser_id IS NOT DISTINCT FROM p.advertiser_id
    AND a.after_cursor IS NOT DISTINCT FROM p.after_cursor
