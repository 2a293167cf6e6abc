WITH counts AS (
    SELECT dataset_variant, CASE kind WHEN 'target' THEN 'all' ELSE variable END AS feature,
           CASE kind WHEN 'target' THEN 'all' ELSE value::INT::VARCHAR END AS category,
           count(*) AS n, count(*) FILTER (target = 1) AS positives, avg(target) AS estimate,
           1.959963984540054::DOUBLE AS z
    FROM clean_answers WHERE kind != 'numeric' GROUP BY ALL
)
SELECT * EXCLUDE (z),
       CASE WHEN n > 0 THEN CASE WHEN positives = 0 THEN 0
           ELSE (positives + z * z / 2 - z * sqrt(positives * (n - positives) / n + z * z / 4))
                / (n + z * z) END END AS ci_lower,
       CASE WHEN n > 0 THEN CASE WHEN positives = n THEN 1
           ELSE (positives + z * z / 2 + z * sqrt(positives * (n - positives) / n + z * z / 4))
                / (n + z * z) END END AS ci_upper
FROM counts
