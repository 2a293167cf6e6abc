SELECT variable AS variable_name,
       count(response_id) - count(value) AS missing_count,
       count(value) FILTER (
           isinf(value) OR NOT list_contains(allowed_values, value)
           OR integer_only AND value != floor(value)
           OR value < min_value OR min_excluded AND value = min_value OR value > max_value
       ) AS invalid_count,
       count(value) - invalid_count AS valid_count,
       missing_count + invalid_count = 0 AS is_valid
FROM variables LEFT JOIN answers USING (variable)
LEFT JOIN codebook ON codebook.variable_name = variable
GROUP BY variable
