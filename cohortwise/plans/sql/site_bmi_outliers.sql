WITH measured AS (FROM responses WHERE site_id IS NOT NULL AND isfinite(bmi)),
fences AS (
    SELECT site_id, quantile_cont(bmi, 0.25) AS q1, quantile_cont(bmi, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_boundary, q3 + 1.5 * (q3 - q1) AS upper_boundary
    FROM measured GROUP BY site_id
)
SELECT response_id, site_id, bmi, lower_boundary, upper_boundary,
       CASE WHEN bmi < lower_boundary THEN 'below' ELSE 'above' END AS direction
FROM measured JOIN fences USING (site_id)
WHERE bmi < lower_boundary - 1e-9 OR bmi > upper_boundary + 1e-9
