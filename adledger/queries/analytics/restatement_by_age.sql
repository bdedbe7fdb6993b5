-- uses: version_pairs
SELECT age_days,
       count(*) AS compared,
       count(*) FILTER (restated) AS restated,
       sum(abs(cost_change_cents)) AS cost_moved_cents,
       sum(conversions_change)::BIGINT AS conversions_gained,
       (SELECT coalesce(sum(abs(cost_change_cents)), 0)
        FROM version_pairs WHERE age_days > p.age_days)
           / (SELECT nullif(sum(abs(cost_change_cents)), 0) FROM version_pairs) AS share_missed
FROM version_pairs p
GROUP BY age_days
