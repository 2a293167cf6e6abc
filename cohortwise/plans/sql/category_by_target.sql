WITH categories AS (
    SELECT variable, target, value::BIGINT AS code, NULL AS code_label, 1 AS size FROM answers
    WHERE kind IN ('binary', 'ordinal') AND target IN (0, 1)
    UNION ALL
    SELECT variable, unnest([0, 1]), answer_code, code_label, 0 FROM code_labels
    JOIN variables ON variable = variable_name AND kind IN ('binary', 'ordinal')
),
classes AS (SELECT diabetes_binary AS target, count(*) AS class_size FROM responses GROUP BY ALL)
SELECT variable AS feature, target, coalesce(code::VARCHAR, 'Missing') AS category,
       coalesce(max(code_label), category) AS category_label, sum(size)::BIGINT AS n,
       100 * n / class_size AS percentage
FROM categories JOIN classes USING (target) GROUP BY variable, target, code, class_size
