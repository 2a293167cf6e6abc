WITH planned AS (
    SELECT variable, 'All' AS group_name FROM variables WHERE kind = 'target'
    UNION ALL
    SELECT variable, unnest(['Target 0', 'Target 1']) FROM variables WHERE kind = 'numeric'
    UNION ALL
    SELECT variable, unnest(range(lowest, highest + 1))::VARCHAR FROM variables
    WHERE kind IN ('binary', 'ordinal')
),
observed AS (
    SELECT variable, dataset_variant = 'full_clean_v1' AS is_full,
           CASE kind WHEN 'target' THEN 'All' WHEN 'numeric' THEN 'Target ' || target
                ELSE value::INT::VARCHAR END AS group_name,
           CASE kind WHEN 'numeric' THEN value ELSE 100 * target END AS amount
    FROM clean_answers
)
SELECT variable AS feature, group_name,
       CASE WHEN group_name LIKE 'Target%' THEN 'mean' ELSE 'category_1_percent' END AS metric,
       count(*) FILTER (is_full) AS n_full, avg(amount) FILTER (is_full) AS estimate_full,
       count(*) FILTER (NOT is_full) AS n_unique,
       avg(amount) FILTER (NOT is_full) AS estimate_unique,
       estimate_unique - estimate_full AS change_unique_minus_full
FROM planned LEFT JOIN observed USING (variable, group_name)
GROUP BY variable, group_name
