WITH planned AS (
    SELECT variable AS variable_a, unnest((SELECT list(variable) FROM variables)) AS variable_b
    FROM variables
),
pairs AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS size,
           nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
    FROM answers a JOIN answers b USING (response_id)
    WHERE a.is_legal AND b.is_legal GROUP BY ALL
)
SELECT variable_a, variable_b, coalesce(size, 0) AS n, correlation
FROM planned LEFT JOIN pairs USING (variable_a, variable_b)
