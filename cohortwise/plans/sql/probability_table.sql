WITH tested AS (
    SELECT dataset_variant, response_id, diabetes_binary, unnest(map_entries(MAP {
        'none': response_id IS NOT NULL,
        'high_bp=1': high_bp = 1,
        'high_chol=1': high_chol = 1,
        'phys_activity=1': phys_activity = 1,
        'high_bp=1 & high_chol=1': high_bp = 1 AND high_chol = 1,
        'high_bp=0 & high_chol=0 & phys_activity=1':
            high_bp = 0 AND high_chol = 0 AND phys_activity = 1,
        'sex=1': sex = 1,
        'age=11': age = 11,
        'income=1': income = 1,
        'income=8': income = 8})) AS test
    FROM clean_names LEFT JOIN clean USING (dataset_variant)
),
counts AS (
    SELECT dataset_variant, test.key AS conditions, count(*) FILTER (test.value) AS denominator,
           count(*) FILTER (test.value AND diabetes_binary = 1) AS numerator,
           nullif(count(response_id), 0) AS size, 1.959963984540054::DOUBLE AS z
    FROM tested GROUP BY ALL
)
SELECT * EXCLUDE (size, z), denominator / size AS p_conditions, numerator / size AS p_joint,
       numerator / nullif(denominator, 0) AS p_conditional,
       CASE WHEN denominator > 0 THEN CASE WHEN numerator = 0 THEN 0
           ELSE (numerator + z * z / 2 - z * sqrt(numerator * (denominator - numerator) / denominator + z * z / 4))
                / (denominator + z * z) END END AS ci_lower,
       CASE WHEN denominator > 0 THEN CASE WHEN numerator = denominator THEN 1
           ELSE (numerator + z * z / 2 + z * sqrt(numerator * (denominator - numerator) / denominator + z * z / 4))
                / (denominator + z * z) END END AS ci_upper
FROM counts
