WITH categories AS (
    SELECT variable, value::BIGINT AS code, NULL AS code_label, 1 AS size FROM answers
    WHERE kind != 'numeric'
    UNION ALL
    SELECT variable, answer_code, code_label, 0 FROM code_labels
    JOIN variables ON variable = variable_name AND kind != 'numeric'
)
SELECT variable AS variable_name, coalesce(code::VARCHAR, 'Missing') AS category,
       coalesce(max(code_label), category) AS category_label, sum(size)::BIGINT AS n,
       100 * n / (SELECT nullif(count(*), 0) FROM responses) AS percentage
FROM categories GROUP BY variable, code
