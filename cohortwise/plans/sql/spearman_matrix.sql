WITH names AS (
    SELECT dataset_variant, ['bmi', 'ment_hlth', 'phys_hlth', 'age', 'education', 'income',
                             'gen_hlth', 'diabetes_binary'] AS ranked
    FROM variant_names
),
planned AS (
    SELECT dataset_variant, variable_a, unnest(ranked) AS variable_b
    FROM (SELECT *, unnest(ranked) AS variable_a FROM names)
),
legal AS (FROM answers WHERE is_legal AND variable IN (SELECT variable_a FROM planned)),
ranks AS (
    SELECT dataset_variant, a.variable AS variable_a, b.variable AS variable_b,
           rank() OVER by_a + count(*) OVER by_a AS rank_a,
           rank() OVER by_b + count(*) OVER by_b AS rank_b
    FROM variants JOIN legal a USING (response_id) JOIN legal b USING (response_id)
    WINDOW by_a AS (PARTITION BY dataset_variant, a.variable, b.variable ORDER BY a.value),
           by_b AS (PARTITION BY dataset_variant, a.variable, b.variable ORDER BY b.value)
)
SELECT dataset_variant, variable_a, variable_b, count(rank_a) AS n,
       nullif(corr(rank_a, rank_b), 'nan'::DOUBLE) AS rho
FROM planned LEFT JOIN ranks USING (dataset_variant, variable_a, variable_b) GROUP BY ALL
