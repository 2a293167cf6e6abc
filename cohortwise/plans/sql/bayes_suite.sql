WITH planned AS (
    SELECT dataset_variant, unnest(['high_bp', 'high_chol', 'phys_activity', 'smoker', 'stroke',
                                    'heart_disease_or_attack', 'diff_walk']) AS variable
    FROM clean_names
)
SELECT dataset_variant, variable AS feature, count(target) AS n, avg(target) AS "prior",
       avg(value) AS evidence, avg(value) FILTER (target = 1) AS likelihood,
       likelihood * "prior" / nullif(evidence, 0) AS bayes_posterior,
       avg(target) FILTER (value = 1) AS direct_posterior,
       abs(bayes_posterior - direct_posterior) <= 1e-9 AS matches,
       direct_posterior / nullif("prior", 0) AS lift
FROM planned LEFT JOIN clean_answers USING (dataset_variant, variable)
GROUP BY dataset_variant, variable
