SELECT dataset_variant, diabetes_binary AS target, count(*) AS n,
       100 * n / sum(n) OVER whole AS percentage,
       sum(n) OVER whole / (n * count(*) OVER whole) AS class_weight,
       max(n) OVER whole / min(n) OVER whole AS imbalance_ratio,
       row_number() OVER (whole ORDER BY n DESC, diabetes_binary) = 1 AS is_majority
FROM clean GROUP BY dataset_variant, diabetes_binary
WINDOW whole AS (PARTITION BY dataset_variant)
