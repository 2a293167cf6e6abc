WITH observed AS (
    SELECT variable, CASE variables.kind WHEN 'numeric' THEN 'double' ELSE 'int' END AS stored_as,
           count(response_id) - count(value) AS missing_count,
           coalesce(100 * missing_count / nullif(count(response_id), 0), 0) AS missing_percent,
           count(DISTINCT value) AS distinct_values,
           distinct_values + least(missing_count, 1) <= 1 AS is_constant
    FROM variables LEFT JOIN answers USING (variable) GROUP BY variable, variables.kind
)
SELECT variable AS variable_name, display_name,
       coalesce(analytical_type, 'unknown') AS analytical_type, variable_role, unit_name,
       observed.* EXCLUDE (variable)
FROM observed LEFT JOIN codebook ON codebook.variable_name = variable
