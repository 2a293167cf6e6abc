WITH measured AS (SELECT dataset_variant, bmi FROM variants WHERE isfinite(bmi)),
fences AS (
    SELECT dataset_variant, count(bmi) AS n, quantile_cont(bmi, 0.25) AS q1,
           quantile_cont(bmi, 0.75) AS q3, q3 - q1 AS iqr,
           q1 - 1.5 * iqr AS lower_boundary, q3 + 1.5 * iqr AS upper_boundary
    FROM variant_names LEFT JOIN measured USING (dataset_variant) GROUP BY dataset_variant
),
flagged AS (
    SELECT fences.*, count(*) FILTER (bmi < lower_boundary - 1e-9) AS below_count,
           count(*) FILTER (bmi > upper_boundary + 1e-9) AS above_count
    FROM fences LEFT JOIN measured USING (dataset_variant) GROUP BY ALL
)
SELECT *, 100 * (below_count + above_count) / nullif(n, 0) AS flagged_percent FROM flagged
