WITH sites AS (
    SELECT site_id, site_name, area_name, count(response_id) AS n,
           count(*) FILTER (diabetes_binary = 1) AS positives, 1.959963984540054::DOUBLE AS z
    FROM survey_sites FULL JOIN valid USING (site_id)
    WHERE site_id IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (z), positives / nullif(n, 0) AS positive_share,
       CASE WHEN n > 0 THEN CASE WHEN positives = 0 THEN 0
           ELSE (positives + z * z / 2 - z * sqrt(positives * (n - positives) / n + z * z / 4))
                / (n + z * z) END END AS ci_lower,
       CASE WHEN n > 0 THEN CASE WHEN positives = n THEN 1
           ELSE (positives + z * z / 2 + z * sqrt(positives * (n - positives) / n + z * z / 4))
                / (n + z * z) END END AS ci_upper,
       positive_share / (SELECT nullif(avg(diabetes_binary), 0) FROM valid) AS lift
FROM sites
