WITH amounts AS (FROM clean_answers WHERE kind = 'numeric'),
summary AS (
    SELECT dataset_variant, variable, target, count(*) AS n, avg(value) AS mean,
           stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
           median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM amounts GROUP BY ALL
),
judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM summary JOIN amounts USING (dataset_variant, variable, target)
)
SELECT dataset_variant, variable AS variable_name, target, n, mean, std, min_value, q1, median, q3,
       max_value, min(least(value, q1)) FILTER (inside) AS lower_whisker,
       max(greatest(value, q3)) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outlier_count
FROM judged GROUP BY ALL
