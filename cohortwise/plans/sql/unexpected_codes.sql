WITH codes AS (
    SELECT variable, value::BIGINT AS code, is_legal, count(*) AS n FROM answers
    WHERE kind != 'numeric' GROUP BY ALL
)
SELECT variable AS variable_name,
       coalesce(sum(n) FILTER (code IS NULL), 0)::BIGINT AS missing_count,
       coalesce(sum(n) FILTER (code IS NOT NULL AND NOT is_legal), 0)::BIGINT AS unexpected_count,
       coalesce(string_agg(code, ',' ORDER BY code), '') AS observed_values,
       coalesce(string_agg(code, ',' ORDER BY code) FILTER (NOT is_legal), '') AS unexpected_values
FROM variables LEFT JOIN codes USING (variable)
WHERE kind != 'numeric' GROUP BY variable
