WITH columns AS (
    SELECT dataset_variant, variable, count(*) - count(value) AS missing,
           count(DISTINCT value) + least(missing, 1) > 1 AS varies
    FROM variants JOIN answers USING (response_id) GROUP BY dataset_variant, variable
),
repeats AS (
    SELECT *, count(*) OVER pattern AS copies, response_id = min(response_id) OVER pattern AS leads
    FROM variants WINDOW pattern AS (PARTITION BY dataset_variant, vector, diabetes_binary)
)
SELECT dataset_variant, count(response_id) AS row_count,
       (SELECT coalesce(sum(missing), 0)::BIGINT FROM columns
        WHERE columns.dataset_variant = variant_names.dataset_variant) AS missing_cells,
       count(*) FILTER (leads) AS distinct_patterns,
       row_count - distinct_patterns AS duplicate_rows,
       coalesce(100 * duplicate_rows / nullif(row_count, 0), 0) AS duplicate_rate_percent,
       count(*) FILTER (copies > 1) AS rows_in_repeated_patterns,
       (SELECT (22 - count(*) FILTER (varies))::INT FROM columns
        WHERE columns.dataset_variant = variant_names.dataset_variant) AS constant_columns,
       count(*) FILTER (diabetes_binary = 0) AS negatives,
       count(*) FILTER (diabetes_binary = 1) AS positives
FROM variant_names LEFT JOIN repeats USING (dataset_variant)
GROUP BY variant_names.dataset_variant
