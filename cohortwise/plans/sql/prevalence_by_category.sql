WITH categories AS (
    SELECT variable, target, value::BIGINT AS code, NULL AS code_label FROM answers
    WHERE kind IN ('binary', 'ordinal') AND target IN (0, 1)
    UNION ALL
    SELECT variable, NULL, answer_code, code_label FROM code_labels
    JOIN variables ON variable = variable_name AND kind IN ('binary', 'ordinal')
)
SELECT variable AS feature, coalesce(code::VARCHAR, 'Missing') AS category,
       coalesce(max(code_label), category) AS category_label, count(target) AS total_observations,
       count(*) FILTER (target = 1) AS target_count, 100 * avg(target) AS target_percentage
FROM categories GROUP BY variable, code
