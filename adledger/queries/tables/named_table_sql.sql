WITH history AS (SELECT * FROM ad_history WHERE _source = 'ads_graphql_api'),
staging AS (SELECT * FROM ad_staging WHERE _source = 'ads_graphql_api'),
added AS (SELECT * FROM staging ANTI JOIN history USING (ad_id, date))
SELECT date,
       (SELECT count(*) FROM history WHERE date = d.date) AS history_rows,
       (SELECT count(*) FROM staging WHERE date = d.date) AS staging_rows,
       (SELECT count(DISTINCT ad_id) FROM history WHERE date = d.date) AS history_ads,
       (SELECT count(DISTINCT ad_id) FROM staging WHERE date = d.date) AS staging_ads,
       (SELECT count(DISTINCT ad_id) FROM added WHERE date = d.date) AS new_ads
FROM (SELECT date FROM history UNION SELECT date FROM staging) d
WHERE date IS NOT NULL
