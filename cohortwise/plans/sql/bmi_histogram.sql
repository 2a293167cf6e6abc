WITH ranges AS (
    SELECT dataset_variant, CASE WHEN min(bmi) = max(bmi) THEN 0.5 ELSE 0 END AS widening,
           min(bmi) - widening AS low, max(bmi) + widening AS high,
           avg(bmi) AS bmi_mean, median(bmi) AS bmi_median
    FROM clean GROUP BY dataset_variant
),
filled AS (
    SELECT dataset_variant, least(floor(((bmi - low) * 30) / (high - low)), 29) AS bin,
           count(*) AS size
    FROM clean JOIN ranges USING (dataset_variant) GROUP BY ALL
)
SELECT dataset_variant, bin::INT AS bin, low + bin * (high - low) / 30 AS bin_lower,
       low + (bin + 1) * (high - low) / 30 AS bin_upper, coalesce(size, 0) AS n,
       bmi_mean, bmi_median
FROM (SELECT *, unnest(range(30)) AS bin FROM ranges) LEFT JOIN filled USING (dataset_variant, bin)
